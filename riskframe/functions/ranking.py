"""Exact running totals, positions and quantiles without single-task windows.

A window partitioned only by a label or a model name puts a whole class on one
task.  The helpers here split every group into range buckets first:

1. bucket boundaries come from an approximate quantile sketch per group (or
   from a caller-supplied bucket column, e.g. high bits of a uniform hash);
   a group gets one bucket per ``ROWS_PER_BUCKET`` of its rows;
2. per-bucket totals are aggregated into a small table whose exclusive running
   sum gives each bucket's offset;
3. the running sum inside each (group, bucket) is a window over one bucket
   only, plus the offset.

Rows never meet by their group alone: boundaries reach them through
:func:`join_group_facts`, offsets and group totals by (group, bucket).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import ship_package

ROWS_PER_BUCKET = 200_000
# Finest split of one group, a power of two (the bucket search halves it).
MAX_BUCKETS = 4096
# Tasks that one group's rows are spread over when facts about it are joined.
SPREAD = 256

_ALL = "_rf_all"


def _with_group(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def join_group_facts(
    rows: DataFrame, facts: DataFrame, group_cols: Sequence[str], spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` (one row per group) to many rows per group.

    Each facts row is copied ``SPREAD`` times and the rows pick a copy by the
    hash of ``spread_by``, so even a group that holds most rows is joined by
    many tasks, whether or not the facts are small enough to broadcast.
    """
    copies = facts.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    spread = rows.withColumn("_copy", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(SPREAD).cast("long")))
    return spread.join(copies, [*group_cols, "_copy"], how).drop("_copy")


def count_below(edges: Column, value: Column, max_edges: int = MAX_BUCKETS) -> Column:
    """How many of the ascending ``edges`` (fewer than ``max_edges``, a power
    of two) are below ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(max_edges.bit_length() - 1))])
    return F.aggregate(
        steps, F.lit(0), lambda n, step: F.when(F.get(edges, n + step - 1) < value, n + step).otherwise(n)
    )


def even_quantiles(value: Column, parts: int, accuracy: int) -> Column:
    """The ``parts - 1`` approximate quantiles that cut ``value`` into equal parts."""
    # One text literal: thousands of single literals would slow every plan down.
    shares = F.split(F.lit(",".join(str(i / parts) for i in range(1, parts))), ",").cast("array<double>")
    return F.percentile_approx(value, shares, accuracy)


def sketch_bucket(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    accuracy: int = 20000,
) -> DataFrame:
    """Add ``_bucket``: the index of ``value_col``'s range bucket within its group.

    Boundaries are approximate quantiles of the group's values, so buckets
    hold similar row counts; equal values always share a bucket.  NULL values
    have bucket -1.
    """
    v = F.col(value_col)
    sketch = df.groupBy(*group_cols).agg(
        even_quantiles(v, MAX_BUCKETS, accuracy).alias("_fine"), F.count(v).alias("_rows")
    )
    n = F.least(F.ceil(F.col("_rows") / rows_per_bucket), F.lit(MAX_BUCKETS)).cast("int")
    edge = F.transform(
        F.sequence(F.lit(1), F.col("_n") - 1),
        lambda i: F.get(F.col("_fine"), F.floor(i * MAX_BUCKETS / F.col("_n")).cast("int") - 1),
    )
    bounds = sketch.withColumn("_n", n).select(*group_cols, F.when(F.col("_n") > 1, edge).alias("_bounds"))
    return (
        join_group_facts(df, bounds, group_cols, value_col, "left")
        .withColumn(
            "_bucket",
            F.when(v.isNull(), F.lit(-1)).when(F.col("_bounds").isNull(), F.lit(0)).otherwise(count_below(F.col("_bounds"), v)),
        )
        .drop("_bounds")
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    *,
    descending: bool = False,
    bucket: Column | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    prefix: str = "cum_",
    total_prefix: str | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` within each group.

    Rows are ordered by ``order_cols`` (ascending, or descending when asked);
    the caller makes that order total, e.g. by aggregating to distinct values
    first or adding a key.  ``bucket`` may supply a range bucket that is
    monotone in the order; otherwise one is sketched from the first order
    column.  ``total_prefix`` also adds each group's totals.

    ``df`` is read three times; pass a stored table when it is costly.
    """
    work, groups = _with_group(df, group_cols)
    if bucket is None:
        work = sketch_bucket(work, groups, order_cols[0], rows_per_bucket)
    else:
        work = work.withColumn("_bucket", bucket)

    totals = work.groupBy(*groups, "_bucket").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols]
    )
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    # These two windows run over one row per bucket.
    whole = Window.partitionBy(*groups)
    before = whole.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
        *[F.sum(f"_t_{c}").over(whole).alias(f"{total_prefix}{c}") for c in sum_cols if total_prefix],
    )
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    inside = (
        Window.partitionBy(*groups, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The windows below need each bucket in one place anyway; without the hint Spark may take the
    # rows for the smaller side and send all of them to every task.
    out = work.join(offsets.hint("shuffle_hash"), [*groups, "_bucket"], "inner")
    out = out.select(
        *[F.col(c) for c in work.columns],
        *[(F.sum(c).over(inside) + F.col(f"_o_{c}")).alias(f"{prefix}{c}") for c in sum_cols],
        *[F.col(f"{total_prefix}{c}") for c in sum_cols if total_prefix],
    ).drop("_bucket")
    if not group_cols:
        out = out.drop(_ALL)
    return out


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    descending: bool = False,
    bucket: Column | None = None,
    name: str = "position",
) -> DataFrame:
    """0-based position of each row within its group under a total order."""
    out = running_totals(
        df.withColumn("_one", F.lit(1)),
        group_cols,
        order_cols,
        ["_one"],
        descending=descending,
        bucket=bucket,
    )
    return out.withColumn(name, (F.col("cum__one") - 1).cast("long")).drop("_one", "cum__one")


# Bits of a value's order key that each scan of the selection settles, from the top.
DIGITS = (13, 13, 13, 13, 12)


def order_keys(values: np.ndarray) -> np.ndarray:
    """Unsigned whole numbers in the order of the doubles ``values``, one for each different value."""
    bits = (values + 0.0).view(np.int64)  # adding zero turns -0.0 into 0.0
    return np.where(bits < 0, ~bits, bits ^ np.int64(-(2**63))).view(np.uint64)


def value_of(key: int) -> float:
    """The double that has this order key."""
    bits = key ^ (1 << 63) if key >> 63 else key ^ ((1 << 64) - 1)
    return float(np.array([bits], np.uint64).view(np.float64)[0])


def digit_counts(
    df: DataFrame, columns: Sequence[str], known: Sequence[set[int]], above: int, width: int
) -> dict[tuple[int, int], dict[int, int]]:
    """How often each next digit follows the leading bits in ``known``: (column, leading bits) -> digit -> count.

    ``above`` bits are settled.  Each task hands on its counters only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for c, column in enumerate(batch.columns):
                keys = order_keys(column.drop_null().to_numpy(zero_copy_only=False))
                digits = ((keys >> np.uint64(64 - above - width)) & np.uint64((1 << width) - 1)).astype(np.int64)
                for lead in known[c]:
                    own = digits[keys >> np.uint64(64 - above) == lead] if above else digits
                    total = totals.setdefault((c, lead), np.zeros(1 << width, np.int64))
                    total += np.bincount(own, minlength=1 << width)
        for (c, lead), total in totals.items():
            digit = np.flatnonzero(total)
            same = np.ones(len(digit), np.int64)
            columns = [same * c, np.full(len(digit), lead, np.uint64).view(np.int64), digit, total[digit]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["c", "lead", "digit", "n"])

    rows = df.select(*[F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)).alias(f"c{i}") for i, c in enumerate(columns)])
    found = rows.mapInArrow(count, "c long, lead long, digit long, n long").groupBy("c", "lead", "digit").agg(F.sum("n").alias("n"))
    out: dict[tuple[int, int], dict[int, int]] = {}
    for c, lead, digit, n in found.collect():
        out.setdefault((c, lead), {})[digit] = n
    return out


def exact_quantiles(df: DataFrame, probs: dict[str, Sequence[float]]) -> dict[str, list[float | None]]:
    """Exact quantiles of columns, by linear interpolation at ``q (n - 1)`` of the sorted known values.

    ``probs`` names the shares wanted of each column; a column without values gives None.  The
    values at the wanted ranks are found digit by digit in five scans, of which only
    counters are shuffled: at most 8192 per scan, task and rank, however many different
    values there are.
    """
    ship_package(df.sparkSession)
    columns = list(probs)
    counts = digit_counts(df, columns, [{0}] * len(columns), 0, DIGITS[0])
    sizes = [sum(counts.get((c, 0), {}).values()) for c in range(len(columns))]
    places = {(c, q): q * (sizes[c] - 1) for c, name in enumerate(columns) if sizes[c] for q in probs[name]}
    # Per wanted rank: the leading bits of its value, and its rank among the values that share them.
    at = {(c, rank): (0, rank) for (c, _), place in places.items() for rank in (math.floor(place), math.ceil(place))}
    above = 0
    for width in DIGITS:
        if above:
            known = [{lead for (own, _), (lead, _) in at.items() if own == c} for c in range(len(columns))]
            counts = digit_counts(df, columns, known, above, width)
        for (c, rank), (lead, left) in at.items():
            for digit, n in sorted(counts[c, lead - (1 << 64) if lead >> 63 else lead].items()):
                if left < n:
                    break
                left -= n
            at[c, rank] = (lead << width | digit, left)
        above += width

    def quantile(c: int, q: float) -> float | None:
        if (c, q) not in places:
            return None
        place = places[c, q]
        low, high = (value_of(at[c, rank][0]) for rank in (math.floor(place), math.ceil(place)))
        return low if low == high else low + (high - low) * (place - math.floor(place))

    return {name: [quantile(c, q) for q in probs[name]] for c, name in enumerate(columns)}


def quantiles_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    probs: dict[str, float],
) -> DataFrame:
    """Exact quantiles per group of a table of (group, distinct value, count), one column per entry of ``probs``.

    Interpolated at ``q (n - 1)`` of the sorted values; groups without values are absent.
    """
    work, groups = _with_group(counts.withColumnRenamed(count_col, "_c"), group_cols)
    cum = running_totals(work, groups, [value_col], ["_c"], total_prefix="_n")
    cum = cum.withColumnRenamed("_n_c", "_n").withColumn("_start", F.col("cum__c") - F.col("_c")).withColumn(
        "_end", F.col("cum__c") - 1
    )
    aggs = []
    for name, q in probs.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        hit_lo = (F.col("_start") <= lo) & (lo <= F.col("_end"))
        hit_hi = (F.col("_start") <= hi) & (hi <= F.col("_end"))
        aggs += [
            F.max(F.when(hit_lo, F.col(value_col))).alias(f"_lo_{name}"),
            F.max(F.when(hit_hi, F.col(value_col))).alias(f"_hi_{name}"),
            F.first(pos - lo).alias(f"_f_{name}"),
        ]
    res = cum.groupBy(*groups).agg(*aggs)
    outs = []
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_f_{name}")
        outs.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    res = res.select(*groups, *outs)
    if not group_cols:
        res = res.drop(_ALL)
    return res


def value_mode(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Most frequent non-null value per group, the smallest on ties."""
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    best = F.min(F.struct((-F.col("_c")).alias("k"), F.col(value_col).alias("v")))
    if group_cols:
        return counts.groupBy(*group_cols).agg(best.alias("_m")).select(
            *group_cols, F.col("_m.v").alias(value_col)
        )
    return counts.agg(best.alias("_m")).select(F.col("_m.v").alias(value_col))
