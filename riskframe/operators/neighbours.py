"""Exact k-nearest neighbours among minority rows, and SMOTE oversampling.

The neighbour search never forms all pairs.

1. Cells: a k-d tree halves the points again and again at the median of the dimension
   in which they spread most.  Cells hold about equally many points, so a dense cluster
   is cut into many small ones.  The tree comes from a bounded sample; it only decides
   who is compared with whom first.
2. Radius: each point is compared with its own cell, which gives an upper bound on the
   distance of its k-th neighbour.
3. Search: a point visits the cells whose bounding box comes within its radius.  All
   others are pruned as a whole.

The result equals brute force.  Ties in distance go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.ranking import positions
from riskframe.session import materialize, ship_package, shuffled

POINTS_PER_CELL = 500
# Bounds the tables of cuts and boxes that every task gets; beyond it cells grow instead.
MAX_CELLS = 1 << 15
SAMPLE_PER_CELL = 8
# Numbers in the work array of one distance computation.
WORK = 4_000_000


def exact_knn(
    points: DataFrame,
    k: int = 5,
    key: str = "applicant_id",
    salt: int = 64,
) -> DataFrame:
    """Each point's k nearest other points: (key, rank, neighbour_id, distance).

    ``points`` holds ``key`` and ``features`` (array<double>, no NULLs).  A
    point gets min(k, points - 1) rows.

    Exact copies of one feature vector are handled without pairing them: only
    the k + 1 smallest ids of each vector take part in the search (found with
    a salted two-step top-k, so a vector shared by a third of all points never
    lands on one task), and every other copy's neighbours are the k smallest
    ids of its vector at distance 0, attached with a salted join.  That join
    gets one row per vector and salt with such copies, never more than there
    are points.
    """
    h = F.pmod(F.xxhash64(F.col(key)), F.lit(salt))
    by_vec_salt = Window.partitionBy("features", "_salt").orderBy(key)
    cand = (
        points.withColumn("_salt", h)
        .withColumn("_r", F.row_number().over(by_vec_salt))
        .where(F.col("_r") <= k + 1)
        .drop("_r")
    )
    by_vec = Window.partitionBy("features").orderBy(key)
    firsts = cand.withColumn("_dup", F.row_number().over(by_vec)).where(F.col("_dup") <= k + 1)
    reps = firsts.select(key, "features")
    rest = points.join(shuffled(reps.select(key)), key, "left_anti")
    # Copies beyond the first k + 1: neighbours are the vector's k smallest ids.
    copies = (
        rest.withColumn("_salt", h)
        .join(shuffled(nearest_copies(cand, k, key)), ["features", "_salt"])
        .select(key, F.posexplode("_ids").alias("_at", "_near"))
        .select(key, (F.col("_at") + 1).alias("rank"), F.col(f"_near.{key}").alias("neighbour_id"), F.lit(0.0).alias("distance"))
    )
    return search_cells(cells(reps, key), k, key).unionByName(copies)


def nearest_copies(cand: DataFrame, k: int, key: str) -> DataFrame:
    """(features, _salt, _ids): the k smallest ids of each vector with more than k points, once per salt in use."""
    ids = F.sort_array(F.collect_list(F.struct(key)))
    found = cand.groupBy("features").agg(ids.alias("_ids"), F.collect_set("_salt").alias("_salts"))
    return found.where(F.size("_ids") > k).select(
        "features", F.explode("_salts").alias("_salt"), F.slice("_ids", 1, k).alias("_ids")
    )


def split_space(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """A k-d tree as rows (dimension, cut, child up to the cut, child above it); a leaf is its own child."""
    nodes: list[tuple] = []

    def grow(points: np.ndarray, n_cells: int) -> int:
        at = len(nodes)
        nodes.append((0, 0.0, at, at))
        spread = points.std(axis=0) if len(points) > 1 else np.zeros(1)
        if n_cells > 1 and spread.max() > 0:
            own = points[:, spread.argmax()]
            cut = np.median(own)
            if cut == own.max():  # most points share the greatest value
                cut = own[own < cut].max()
            low = own <= cut
            nodes[at] = (spread.argmax(), cut, grow(points[low], n_cells // 2), grow(points[~low], n_cells - n_cells // 2))
        return at

    grow(sample, n_cells)
    return np.array(nodes, dtype=float)


def locate(tree: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The leaf that each point lies in."""
    node, before = np.zeros(len(points), np.int64), None
    while before is None or (node != before).any():
        before = node
        own = points[np.arange(len(points)), tree[node, 0].astype(np.int64)]
        node = np.where(own <= tree[node, 1], tree[node, 2], tree[node, 3]).astype(np.int64)
    return node


def vectors(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def cells(points: DataFrame, key: str, per_cell: int = POINTS_PER_CELL) -> DataFrame:
    """(cell, ids, values, low, high): the points of each k-d cell, by id, and its bounding box."""
    ship_package(points.sparkSession)
    points = points.select(F.col(key).cast("long").alias("id"), "features")
    found = points.agg(F.count("*").alias("n"), F.max(F.size("features")).alias("dims")).first()
    n, dims = found.n, found.dims or 0
    n_cells = min(MAX_CELLS, -(-n // per_cell))
    chosen = F.pmod(F.xxhash64("id"), F.lit(max(1, n // (SAMPLE_PER_CELL * max(1, n_cells))))) == 0
    sample = np.array([r.features for r in points.where(chosen).select("features").collect()], dtype=float)
    tree = split_space(sample.reshape(-1, dims or 1), n_cells)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = locate(tree, vectors(batch.column(1), dims))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["cell", "id", "features"])

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        values = vectors(table["features"].combine_chunks(), dims)
        return pa.table(
            {
                "cell": table["cell"].slice(0, 1),
                "ids": [table["id"].to_numpy().astype("<i8").tobytes()],
                "values": [values.astype("<f8").tobytes()],
                "low": [values.min(axis=0)],
                "high": [values.max(axis=0)],
            }
        )

    placed = points.mapInArrow(assign, "cell long, id long, features array<double>")
    packed = placed.groupBy("cell").applyInArrow(
        pack, "cell long, ids binary, values binary, low array<double>, high array<double>"
    )
    return materialize(packed)


def distances(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, distances to all of ``b``) for slices of ``a``."""
    step = max(1, WORK // max(1, b.size))
    for start in range(0, len(a), step):
        yield start, np.sqrt(((a[start : start + step, None] - b[None]) ** 2).sum(axis=2))


def visits(packed: DataFrame, k: int) -> DataFrame:
    """(cell, ids, values, radius): the points that have to look into each cell for their k nearest.

    Each row holds points of one cell.  What every task gets is the table of bounding boxes, at
    most ``MAX_CELLS`` rows.
    """
    boxes = packed.select("cell", "low", "high", (F.octet_length("ids") / 8).cast("long").alias("n")).toPandas()
    names = boxes.cell.to_numpy()
    low, high = (np.array(boxes[c].tolist(), dtype=float) for c in ("low", "high"))
    counts = boxes.n.to_numpy()

    def radius(points: np.ndarray) -> np.ndarray:
        """Upper bound on the distance of each point's k-th neighbour."""
        if len(points) > k:
            # The smallest distance of all is that to the point itself.
            return np.concatenate([np.partition(d, k, axis=1)[:, k] for _, d in distances(points, points)])
        # Whole boxes, the nearest first, until they hold enough points.
        out = np.empty(len(points))
        for i, x in enumerate(points):
            far = np.sqrt((np.maximum(np.abs(x - low), np.abs(x - high)) ** 2).sum(axis=1))
            order = far.argsort()
            enough = np.searchsorted(counts[order].cumsum(), k + 1)
            out[i] = far[order[enough]] if enough < len(order) else np.inf
        return out

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(ids, "<i8")
                points = np.frombuffer(values, "<f8").reshape(len(ids), -1)
                reach = radius(points) * (1 + 1e-9) + 1e-12  # what rounding may take from a box's distance
                apart = np.maximum(np.maximum(low - points.max(axis=0), points.min(axis=0) - high), 0)
                for j in np.flatnonzero(np.sqrt((apart**2).sum(axis=1)) <= reach.max()):
                    gap = np.maximum(np.maximum(low[j] - points, points - high[j]), 0)
                    near = np.sqrt((gap**2).sum(axis=1)) <= reach
                    if near.any():
                        row = [names[j]], [ids[near].tobytes()], [points[near].tobytes()], [reach[near].tobytes()]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["cell", "q_ids", "q_values", "radius"])

    return packed.select("ids", "values").mapInArrow(look, "cell long, q_ids binary, q_values binary, radius binary")


def search_cells(packed: DataFrame, k: int, key: str) -> DataFrame:
    """Each packed point's k nearest others: (key, rank, neighbour_id, distance)."""
    met = visits(packed, k).join(shuffled(packed.select("cell", "ids", "values")), "cell").drop("cell")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_values, radius, ids, values in zip(*(c.to_pylist() for c in batch.columns)):
                q_ids, ids, reach = np.frombuffer(q_ids, "<i8"), np.frombuffer(ids, "<i8"), np.frombuffer(radius, "<f8")
                asked = np.frombuffer(q_values, "<f8").reshape(len(q_ids), -1)
                for start, d in distances(asked, np.frombuffer(values, "<f8").reshape(len(ids), -1)):
                    part = slice(start, start + len(d))
                    d[q_ids[part, None] == ids] = np.inf
                    limit = reach[part, None]
                    if k < len(ids):
                        limit = np.minimum(limit, np.partition(d, k - 1, axis=1)[:, k - 1 : k])
                    i, j = np.nonzero((d <= limit) & (d < np.inf))
                    # Points at the limit may be more than k; ids go up within a cell, so the first of them count.
                    order = np.lexsort((j, d[i, j], i))
                    i, j = i[order], j[order]
                    first = np.arange(len(i)) - np.searchsorted(i, i) < k
                    i, j = i[first], j[first]
                    columns = [q_ids[start + i], ids[j], d[i, j]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "neighbour_id", "distance"])

    found = met.mapInArrow(search, "id long, neighbour_id long, distance double")
    order = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("id").alias(key), F.col("rank").cast("int").alias("rank"), "neighbour_id", "distance")


def feature_array(df: DataFrame, features: Sequence[str]) -> Column:
    return F.array(*[F.col(f"`{c}`").cast("double") for c in features])


def _unit(h: Column) -> Column:
    """A uniform double in [0, 1) from a 64-bit hash."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def smote(
    df: DataFrame,
    features: Sequence[str],
    key: str = "applicant_id",
    label: str = "label",
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Balance ``df`` 1:1 by adding synthetic minority rows.

    Output columns: key, synthetic, parent_id, neighbour_id, features
    (array<double>), label.  Original rows come back unchanged.  Exactly
    (majority - minority) synthetic rows are added: minority rows are dealt
    the synthetic rows round-robin in seeded hash order; each picks one of its
    k nearest minority neighbours and one u in [0, 1) by hash, and
    interpolates ``x + u (y - x)``.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        raise ValueError("oversampling needs two classes")
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    n_min, n_maj = counts[minority], counts[majority]
    base = df.select(
        F.col(key),
        F.lit(False).alias("synthetic"),
        F.lit(None).cast("bigint").alias("parent_id"),
        F.lit(None).cast("bigint").alias("neighbour_id"),
        feature_array(df, features).alias("features"),
        F.col(label).cast("bigint").alias(label),
    )
    minority_pts = materialize(
        base.where((F.col(label) == minority) & F.forall("features", lambda x: x.isNotNull())).select(key, "features")
    )
    m = minority_pts.count()
    if m < k + 1:
        raise ValueError(f"oversampling needs at least {k + 1} minority rows with complete features, got {m}")
    need = n_maj - n_min
    if need <= 0:
        return base
    nn = exact_knn(minority_pts, k, key)
    h = F.xxhash64(F.col(key), F.lit(seed), F.lit("parent"))
    ranked = positions(minority_pts.withColumn("_h", h), [], ["_h", key], bucket=F.shiftright(F.col("_h"), 52), name="_r")
    per, extra = divmod(need, m)
    n_syn = F.lit(per) + F.when(F.col("_r") < extra, 1).otherwise(0)
    parents = ranked.where(n_syn > 0).select(
        F.col(key).alias("parent_id"), F.col("features").alias("px"), F.explode(F.sequence(F.lit(1), n_syn)).alias("_j")
    )
    pick = F.xxhash64(F.col("parent_id"), F.col("_j"), F.lit(seed), F.lit("neighbour"))
    parents = parents.withColumn("rank", (F.pmod(pick, F.lit(min(k, m - 1))) + 1).cast("int"))
    parents = parents.withColumn("_u", _unit(F.xxhash64(F.col("parent_id"), F.col("_j"), F.lit(seed), F.lit("gap"))))
    syn = parents.join(shuffled(nn.select(F.col(key).alias("parent_id"), "rank", "neighbour_id")), ["parent_id", "rank"])
    syn = syn.join(shuffled(minority_pts.select(F.col(key).alias("neighbour_id"), F.col("features").alias("py"))), "neighbour_id")
    interp = F.zip_with(F.col("px"), F.col("py"), lambda a, b: a + F.col("_u") * (b - a))
    synthetic = syn.select(
        F.lit(None).cast("bigint").alias(key),
        F.lit(True).alias("synthetic"),
        "parent_id",
        "neighbour_id",
        interp.alias("features"),
        F.lit(minority).cast("bigint").alias(label),
    )
    return base.unionByName(synthetic)
