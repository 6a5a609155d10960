"""Exact nearest neighbours of a set of query vectors, by blocks of quantised products.

Vectors are packed into tiles.  A product of two int8 tiles gives all distances
between their quantised vectors; each is off by at most the two quantisation errors.
Only pairs whose lower bound reaches the k-th smallest upper bound are computed
again from the original values.  Heaps merge what the tiles find.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import ship_package

TILE = 4096
# Heap entries a task holds before it hands them on.
HELD = 1_000_000


def usable(vector: Column) -> Column:
    """Whether a vector is there, is finite throughout and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def tiles(vectors: DataFrame) -> DataFrame:
    """(size, ids, values) tiles from (id, vector) rows; a tile holds vectors of one size."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, list[float]]]] = {}

        def tile(size: int) -> pa.RecordBatch:
            rows = waiting.pop(size)
            ids = np.array([i for i, _ in rows], "<i8").tobytes()
            values = np.array([v for _, v in rows], "<f8").tobytes()
            return pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "ids": [ids], "values": [values]})

        for batch in batches:
            for i, v in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.setdefault(len(v), []).append((i, v))
                if len(waiting[len(v)]) == TILE:
                    yield tile(len(v))
        for size in list(waiting):
            yield tile(size)

    return vectors.mapInArrow(pack, "size int, ids binary, values binary")


class Tile:
    """Vectors with their int8 form, and what each loses by it."""

    def __init__(self, size: int, ids: bytes, values: bytes) -> None:
        self.ids = np.frombuffer(ids, "<i8")
        self.again = np.ones(len(self.ids), bool)  # whether an earlier vector has the same id
        self.again[np.unique(self.ids, return_index=True)[1]] = False
        self.exact = np.frombuffer(values, "<f8").reshape(-1, size)
        self.scale = np.abs(self.exact).max(axis=1) / 127
        self.codes = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        near = self.codes * self.scale[:, None]
        self.squares = (near * near).sum(axis=1)
        # Rounding in the products is far below this part of a vector's length.
        self.error = np.sqrt(((self.exact - near) ** 2).sum(axis=1)) + 1e-6 * np.sqrt(self.squares)


def tile_neighbours(queries: Tile, others: Tile, k: int) -> Iterator[tuple[int, float, int]]:
    """(query id, distance, id) of at least the ``k`` nearest ids of ``others`` to each query."""
    # Products of int8 codes are whole numbers that doubles add up exactly.
    dots = queries.codes.astype(np.float64) @ others.codes.astype(np.float64).T
    squares = queries.squares[:, None] + others.squares - 2 * dots * queries.scale[:, None] * others.scale
    middle = np.sqrt(np.maximum(squares, 0))
    slack = queries.error[:, None] + others.error
    own = queries.ids[:, None] == others.ids
    # Each id counts once, or copies would take the places of other neighbours.
    upper = np.where(own | others.again, np.inf, middle + slack)
    limit = np.partition(upper, k - 1, axis=1)[:, k - 1 : k] if k < len(others.ids) else np.inf
    left, right = np.nonzero((middle - slack <= limit) & ~own)
    for start in range(0, len(left), TILE):
        i, j = left[start : start + TILE], right[start : start + TILE]
        gaps = queries.exact[i] - others.exact[j]
        distances = np.sqrt((gaps * gaps).sum(axis=1))
        yield from zip(queries.ids[i].tolist(), distances.tolist(), others.ids[j].tolist())


def offer(heap: list[tuple[float, int]], entry: tuple[float, int], k: int) -> None:
    """Put a (-distance, -id) entry on a heap of the ``k`` nearest ids, each with its least distance."""
    if len(heap) == k and entry <= heap[0]:
        return
    at = next((n for n, (_, other) in enumerate(heap) if other == entry[1]), None)
    if at is not None:
        if entry > heap[at]:
            heap[at] = entry
            heapq.heapify(heap)
    elif len(heap) < k:
        heapq.heappush(heap, entry)
    else:
        heapq.heapreplace(heap, entry)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest ids of each id that ``is_query`` selects.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller
    id.  Repeated rows count once, and an id with several vectors is as near as the
    nearest of them.  Rows with a null id, and vectors that are null, zero or hold null or
    non-finite components, take no part.  A query is not its own neighbour, nor are
    other rows with its id; vectors of different length are never compared.  Fewer
    than ``k`` candidates are all returned.  ``id_col`` must be an integer.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    fit = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    columns = [F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")]
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Every query tile meets every group of the other tiles once.
    asked = tiles(fit.where(is_query).select(*columns)).select(
        "size", F.col("ids").alias("q_ids"), F.col("values").alias("q_values"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part")
    )
    others = tiles(fit.select(*columns)).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
    met = asked.join(others, ["part", "size"]).select("size", "q_ids", "q_values", "ids", "values")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}

        def found() -> pa.RecordBatch:
            rows = [(q, i, -d) for q, heap in heaps.items() for d, i in ((x[0], -x[1]) for x in heap)]
            heaps.clear()
            ids, near, scores = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(near, pa.int64()), pa.array(scores, pa.float64())],
                ["query_id", "id", "score"],
            )

        for batch in batches:
            for row in range(batch.num_rows):
                size, q_ids, q_values, ids, values = (c[row].as_py() for c in batch.columns)
                for query, distance, other in tile_neighbours(Tile(size, q_ids, q_values), Tile(size, ids, values), k):
                    offer(heaps.setdefault(query, []), (-distance, -other), k)
                if len(heaps) * k > HELD:
                    yield found()
        yield found()

    found = met.mapInArrow(search, "query_id long, id long, score double")
    best = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
