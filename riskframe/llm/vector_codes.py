"""Compresses vectors to one byte per part, with codebooks trained on all of them.

Components become integers, so all sums and distances are exact and don't depend on how
the rows are dealt.  The nearest entry of a part is found by equal-average search: the
squared gap between the component sums of a part and an entry, divided by their
dimension, never exceeds their squared distance.  Entries are sorted by their sum and
tried outwards from the part's own, until the next gap on both sides is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskframe.session import ship_package

SCALE = 1024
# Parts of similar sum that are searched together, and entries tried at once.
TILE, STEP = 512, 32


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """Each component times ``SCALE``, rounded down."""
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    # Doubles hold whole numbers below 2 ** 53; squared sums of gaps must stay there.
    if scaled.size and size * 2 * np.abs(scaled).max() >= 2**26:
        raise ValueError(f"components of {size}-dimensional vectors must be below {2**25 / size / SCALE:g}")
    return scaled.reshape(len(vectors), size)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the entry nearest to each row of ``parts``, the lower index if equal."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sorted_entries, dimension = entries[order], max(entries.shape[1], 1)
    sums, squares = sorted_entries.sum(axis=1), (sorted_entries**2).sum(axis=1)
    index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts))
    part_sums = parts.sum(axis=1)
    by_sum = np.argsort(part_sums, kind="stable")
    for start in range(0, len(parts), TILE):
        rows = by_sum[start : start + TILE]
        tile, own = parts[rows], part_sums[rows]
        own_squares = (tile**2).sum(axis=1)
        best, at = np.full(len(rows), np.inf), np.full(len(rows), len(order))

        def reaches(gap: np.ndarray) -> bool:
            return bool((np.maximum(gap, 0) ** 2 <= best * dimension).any())

        def attempt(low: int, high: int) -> None:
            found = own_squares[:, None] + squares[low:high] - 2 * (tile @ sorted_entries[low:high].T)
            least = found.min(axis=1)
            first = np.where(found == least[:, None], order[low:high], len(order)).min(axis=1)
            better = (least < best) | ((least == best) & (first < at))
            best[better], at[better] = least[better], first[better]

        low = high = int(np.searchsorted(sums, own[len(own) // 2]))
        up = down = True
        while up or down:
            if up := high < len(order) and reaches(sums[high] - own):
                attempt(high, min(high + STEP, len(order)))
                high = min(high + STEP, len(order))
            if down := low > 0 and reaches(own - sums[low - 1]):
                attempt(max(low - STEP, 0), low)
                low = max(low - STEP, 0)
        index[rows], distance[rows] = at, best
    return index, distance


def slices(size: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal if its size allows."""
    return [slice(size * p // parts, size * (p + 1) // parts) for p in range(parts)]


def first_codebooks(vectors: DataFrame, id_col: str, vector_col: str, cuts: list[slice], entries: int) -> list[np.ndarray]:
    """The parts of the vectors with the ``entries`` smallest ids, in their order."""
    ids = vectors.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(id_col).limit(entries).collect()
    if not ids:
        return []
    chosen = vectors.where(F.col(id_col) <= ids[-1][0]).groupBy(id_col).agg(F.min(vector_col).alias("vector"))
    rows = chosen.orderBy(id_col).select(F.col("vector").cast("array<double>")).collect()
    whole = whole_numbers(pa.array([r[0] for r in rows]), cuts[-1].stop)
    return [whole[:, c] for c in cuts]


def improved(vectors: DataFrame, vector_col: str, cuts: list[slice], codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(b), np.int64) for b in codebooks]
        sums = [np.zeros(b.shape, np.int64) for b in codebooks]
        for batch in batches:
            whole = whole_numbers(batch.column(0), cuts[-1].stop)
            for cut, book, count, total in zip(cuts, codebooks, counts, sums):
                index, _ = nearest_entries(whole[:, cut], book)
                count += np.bincount(index, minlength=len(book))
                np.add.at(total, index, whole[:, cut].astype(np.int64))
        for part, (count, total) in enumerate(zip(counts, sums)):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(np.full(len(used), part, np.int32)),
                    "entry": pa.array(used.astype(np.int32)),
                    "n": pa.array(count[used]),
                    "total": pa.array(list(total[used]), pa.list_(pa.int64())),
                }
            )

    found = vectors.select(vector_col).mapInArrow(totals, "part int, entry int, n long, total array<long>")
    each = found.select("part", "entry", "n", F.posexplode("total").alias("position", "value"))
    # One row per component of the codebooks comes back, whatever the number of vectors.
    means = each.groupBy("part", "entry", "position").agg(F.sum("value"), F.sum("n")).collect()
    books = [b.copy() for b in codebooks]
    for part, entry, position, total, n in means:
        books[part][entry, position] = total // n
    return books


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` with ``code`` (one byte per part) and ``error`` in place of the vector; and the codebooks.

    A codebook has up to ``entries`` (at most 256) entries per part.  It starts from the vectors
    with the smallest ids and is improved in ``rounds`` passes over all vectors.
    ``error`` is the squared distance between a vector's whole numbers and what its
    code stands for.

    Vectors that are null or hold null or non-finite components are left out.  Vectors of
    another length than most have a null code and error, as all have if no row has an
    id.  Rows with a null id are encoded but don't start a codebook; of several vectors
    of one id the least does.  Columns named ``code`` or ``error`` are replaced.
    """
    ship_package(vectors.sparkSession)
    kept = vectors.where(complete(F.col(vector_col)))
    sizes = kept.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    cuts = slices(size, parts)
    same = kept.where(F.size(vector_col) == size)
    codebooks = first_codebooks(same, id_col, vector_col, cuts, entries)
    for _ in range(rounds if codebooks else 0):
        codebooks = improved(same, vector_col, cuts, codebooks)

    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    types = [to_arrow_type(vectors.schema[c].dataType) for c in others]
    schema = pa.schema([*zip(others, types), ("code", pa.binary()), ("error", pa.int64())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *rest, column = batch.columns
            fits = pc.equal(pc.list_value_length(column), size if codebooks else -1)
            whole = whole_numbers(column.filter(fits), size)
            found = [nearest_entries(whole[:, cut], book) for cut, book in zip(cuts, codebooks)]
            places = np.full(batch.num_rows, -1)
            places[fits.to_numpy(zero_copy_only=False)] = np.arange(len(whole))
            take = pa.array(places, mask=places < 0)
            codes = np.array([index for index, _ in found], np.uint8).T if found else np.zeros((0, parts), np.uint8)
            errors = sum((distance for _, distance in found), np.zeros(len(whole))).astype(np.int64)
            code = pa.array([c.tobytes() for c in codes], pa.binary()).take(take)
            columns = [c.cast(t) for c, t in zip(rest, types)]
            yield pa.RecordBatch.from_arrays([*columns, code, pa.array(errors).take(take)], schema=schema)

    fields = "".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}, " for c in others)
    quoted = [F.col(f"`{c}`") for c in (*others, vector_col)]
    return kept.select(*quoted).mapInArrow(encode, fields + "code binary, error long"), codebooks
