"""Per-applicant rollups of the five loan-history tables.

Each history table (instalment payments, card statements, POS / cash loan
balances, prior applications, bureau records) is rolled up to one row per
``SK_ID_CURR``.  A rollup is declared once as a list of :class:`Feature`
entries; from that list the module derives

* the batch aggregation (``groupBy(key).agg(...)``, partially aggregated on
  the map side, so a hot applicant costs one row per map task in the shuffle),
* mergeable partial state (sums, counts, maxima and distinct-id sets) used by
  incremental updates, and
* the finishing projection from partial state to features.

Shares follow the lender's rule: a test on a missing value counts as false
but the row stays in the denominator.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import safe_div

KEY = "SK_ID_CURR"


@dataclass(frozen=True)
class Feature:
    """One rollup output.

    kind is ``count`` (non-null values), ``avg``, ``max``, ``share`` (of all
    rows where ``expr`` is true) or ``distinct`` (distinct non-null values).
    ``expr`` builds the per-row input column.
    """

    name: str
    kind: str
    expr: Callable[[], Column]
    dtype: str = "double"


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _delay() -> Column:
    return F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")


def _paid() -> Column:
    return safe_div(F.col("AMT_PAYMENT"), F.col("AMT_INSTALMENT"))


def _util() -> Column:
    return safe_div(F.col("AMT_BALANCE"), F.col("AMT_CREDIT_LIMIT_ACTUAL"))


ROLLUPS: dict[str, tuple[str, list[Feature]]] = {
    "installments": (
        "instalment_payments",
        [
            Feature("inst_count", "count", _delay, "bigint"),
            Feature("inst_avg_delay", "avg", _delay),
            Feature("inst_max_delay", "max", _delay),
            Feature("inst_late_ratio", "share", lambda: _delay() > 0),
            Feature("inst_early_ratio", "share", lambda: _delay() < -5),
            Feature("inst_avg_payment_ratio", "avg", _paid),
            Feature("inst_underpaid_ratio", "share", lambda: _paid() < 0.95),
        ],
    ),
    "cards": (
        "card_statements",
        [
            Feature("cc_months", "count", _c("MONTHS_BALANCE"), "bigint"),
            Feature("cc_avg_utilization", "avg", _util),
            Feature("cc_max_utilization", "max", _util),
            Feature("cc_avg_balance", "avg", _c("AMT_BALANCE")),
            Feature("cc_avg_drawings", "avg", _c("AMT_DRAWINGS_CURRENT")),
            Feature("cc_avg_atm_drawings", "avg", _c("AMT_DRAWINGS_ATM_CURRENT")),
            Feature("cc_avg_payment", "avg", _c("AMT_PAYMENT_CURRENT")),
            Feature("cc_max_dpd", "max", _c("SK_DPD"), "bigint"),
            Feature("cc_avg_dpd", "avg", _c("SK_DPD")),
        ],
    ),
    "pos": (
        "pos_cash_balances",
        [
            Feature("pos_months", "count", _c("MONTHS_BALANCE"), "bigint"),
            Feature("pos_completed_ratio", "share", lambda: F.col("NAME_CONTRACT_STATUS") == "Completed"),
            Feature("pos_max_dpd", "max", _c("SK_DPD"), "bigint"),
            Feature("pos_avg_dpd", "avg", _c("SK_DPD")),
            Feature("pos_avg_instalments_left", "avg", _c("CNT_INSTALMENT_FUTURE")),
        ],
    ),
    "previous": (
        "prior_applications",
        [
            Feature("prev_app_count", "distinct", _c("SK_ID_PREV"), "bigint"),
            Feature("prev_approved_ratio", "share", lambda: F.col("NAME_CONTRACT_STATUS") == "Approved"),
            Feature("prev_refused_ratio", "share", lambda: F.col("NAME_CONTRACT_STATUS") == "Refused"),
            Feature("prev_avg_credit", "avg", _c("AMT_CREDIT")),
            Feature("prev_avg_annuity", "avg", _c("AMT_ANNUITY")),
        ],
    ),
    "bureau": (
        "bureau_records",
        [
            Feature("bureau_count", "distinct", _c("SK_ID_BUREAU"), "bigint"),
            Feature("bureau_active_ratio", "share", lambda: F.col("CREDIT_ACTIVE") == "Active"),
            Feature("bureau_overdue_ratio", "share", lambda: F.col("CREDIT_DAY_OVERDUE") > 0),
            Feature("bureau_avg_credit", "avg", _c("AMT_CREDIT_SUM")),
            Feature("bureau_max_overdue_amt", "max", _c("AMT_CREDIT_MAX_OVERDUE")),
            Feature("bureau_avg_debt", "avg", _c("AMT_CREDIT_SUM_DEBT")),
        ],
    ),
}

ROLLUP_ORDER = ["installments", "cards", "pos", "previous", "bureau"]

HISTORY_FEATURES = [f.name for r in ROLLUP_ORDER for f in ROLLUPS[r][1]]

# The 17 application columns of the enriched model, in stored order.
APPLICATION_FEATURES = [
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "AMT_GOODS_PRICE",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "DAYS_REGISTRATION",
    "DAYS_ID_PUBLISH",
    "EXT_SOURCE_1",
    "EXT_SOURCE_2",
    "EXT_SOURCE_3",
    "CNT_CHILDREN",
    "CNT_FAM_MEMBERS",
    "REGION_RATING_CLIENT",
    "DAYS_LAST_PHONE_CHANGE",
    "OBS_30_CNT_SOCIAL_CIRCLE",
    "DEF_30_CNT_SOCIAL_CIRCLE",
]

ENRICHED_FEATURES = APPLICATION_FEATURES + HISTORY_FEATURES


def _batch_agg(f: Feature) -> Column:
    e = f.expr()
    if f.kind == "count":
        out = F.count(e)
    elif f.kind == "avg":
        out = F.avg(e.cast("double"))
    elif f.kind == "max":
        out = F.max(e)
    elif f.kind == "share":
        out = F.avg(F.when(e, F.lit(1.0)).otherwise(F.lit(0.0)))
    elif f.kind == "distinct":
        out = F.count_distinct(e)
    else:
        raise ValueError(f.kind)
    return out.cast(f.dtype).alias(f.name)


def rollup(history: DataFrame, name: str) -> DataFrame:
    """One row per applicant with at least one row in ``history``."""
    feats = ROLLUPS[name][1]
    return history.groupBy(KEY).agg(*[_batch_agg(f) for f in feats])


def installment_features(df: DataFrame) -> DataFrame:
    """Payment timeliness and completeness per applicant."""
    return rollup(df, "installments")


def card_features(df: DataFrame) -> DataFrame:
    """Card utilisation, drawings, payments and arrears per applicant."""
    return rollup(df, "cards")


def pos_features(df: DataFrame) -> DataFrame:
    """POS / cash loan completion and arrears per applicant."""
    return rollup(df, "pos")


def previous_application_features(df: DataFrame) -> DataFrame:
    """Counts, outcome shares and mean amounts of earlier applications."""
    return rollup(df, "previous")


def bureau_features(df: DataFrame) -> DataFrame:
    """Exposure and overdue features from other lenders' reports."""
    return rollup(df, "bureau")


def combine_rollups(parts: Mapping[str, DataFrame]) -> DataFrame:
    """Stack per-source rollups into one row per applicant, all 32 features.

    Every input has one row per key, so a union of null-padded rows followed
    by one ``groupBy`` with ``first(..., ignorenulls)`` equals the chain of
    full outer joins, with a single shuffle of per-applicant rows.  An
    applicant without rows in a source gets NULL in all of its columns.
    """
    padded = []
    for r in ROLLUP_ORDER:
        names = {f.name: f for f in ROLLUPS[r][1]}
        cols = [F.col(KEY)]
        for rr in ROLLUP_ORDER:
            for f in ROLLUPS[rr][1]:
                if f.name in names:
                    cols.append(F.col(f.name).cast(f.dtype).alias(f.name))
                else:
                    cols.append(F.lit(None).cast(f.dtype).alias(f.name))
        padded.append(parts[r].select(*cols))
    stacked = padded[0]
    for p in padded[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy(KEY).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in HISTORY_FEATURES]
    )


def alternate_features(histories: Mapping[str, DataFrame]) -> DataFrame:
    """All five rollups for every applicant present in any history table.

    ``histories`` maps rollup names (installments, cards, pos, previous,
    bureau) to the raw history tables.
    """
    return combine_rollups({r: rollup(histories[r], r) for r in ROLLUP_ORDER})


def enriched_dataset(applications: DataFrame, features: DataFrame) -> DataFrame:
    """Each application with its 17 application columns and 32 history
    features as doubles; every NULL among the 49 becomes 0.

    One row per application: the history table holds one row per key, so the
    left join never multiplies rows, and history keys without an application
    drop out.
    """
    spine = applications.select(
        KEY, "TARGET", *[F.col(c).cast("double").alias(c) for c in APPLICATION_FEATURES]
    )
    out = spine.join(features, KEY, "left")
    return out.select(
        KEY,
        "TARGET",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ENRICHED_FEATURES],
    )


def _hll_count(c: str, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))


def approx_history_counts(previous: DataFrame, bureau: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct earlier-loan and bureau-credit ids per applicant.

    HLL sketches merge map-side, so a hot applicant never gathers its ids in
    one place, and a repeated row never changes a sketch.  The sketch keeps
    exact coupon lists while a key has few ids (small counts come out exact)
    and switches to 2^lg_k registers beyond that: lg_k 14 gives a relative
    standard error near 0.8 %, so 5 % is over six standard errors.
    """
    p = previous.groupBy(KEY).agg(
        _hll_count("SK_ID_PREV", lg_k).cast("bigint").alias("prev_app_count_est")
    )
    b = bureau.groupBy(KEY).agg(
        _hll_count("SK_ID_BUREAU", lg_k).cast("bigint").alias("bureau_count_est")
    )
    stacked = p.select(KEY, "prev_app_count_est", F.lit(None).cast("bigint").alias("bureau_count_est"))
    stacked = stacked.unionByName(
        b.select(KEY, F.lit(None).cast("bigint").alias("prev_app_count_est"), "bureau_count_est")
    )
    return stacked.groupBy(KEY).agg(
        F.first("prev_app_count_est", ignorenulls=True).alias("prev_app_count_est"),
        F.first("bureau_count_est", ignorenulls=True).alias("bureau_count_est"),
    )


# Fields the enriched model requires, and defaults applied when a field is omitted.
ENRICHED_REQUIRED = [
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "AMT_GOODS_PRICE",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "DAYS_REGISTRATION",
    "DAYS_ID_PUBLISH",
]
ENRICHED_DEFAULTS = {
    "CNT_CHILDREN": 0.0,
    "CNT_FAM_MEMBERS": 1.0,
    "REGION_RATING_CLIENT": 2.0,
    "DAYS_LAST_PHONE_CHANGE": 0.0,
}


def validate_enriched(applications: DataFrame) -> DataFrame:
    """Required-field check and defaults for the enriched model's inputs.

    A NULL counts as omitted.  ``errors`` lists omitted required fields in
    ascending order; the 17 application fields come back as doubles with the
    defaults applied.  There are no range rules.
    """
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(ENRICHED_REQUIRED)]
    errors = F.array_compact(F.array(*missing))
    cols = []
    for c in APPLICATION_FEATURES:
        v = F.col(c).cast("double")
        if c in ENRICHED_DEFAULTS:
            v = F.coalesce(v, F.lit(ENRICHED_DEFAULTS[c]))
        cols.append(v.alias(c))
    return applications.select(
        KEY, (F.size(errors) == 0).alias("is_valid"), errors.alias("errors"), *cols
    )


def align_features(df: DataFrame, features: list[str] = ENRICHED_FEATURES) -> DataFrame:
    """Project onto the model's features in stored order as doubles; absent
    or NULL features become 0.0 and other input columns are dropped."""
    present = set(df.columns)
    cols = [
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if c in present else F.lit(0.0).alias(c)
        for c in features
    ]
    return df.select(KEY, *cols)


# ----------------------------------------------------------------------------
# Mergeable state, for incremental updates of the feature table.


def _state_columns(f: Feature) -> list[tuple[str, str, str, Column | None]]:
    """(state column, type, merge function, aggregate of new rows) for one feature.

    Distinct ids are counted from a table of the ids seen so far, not from new rows.
    """
    e, n = f.expr(), f.name
    if f.kind == "count":
        return [(f"{n}__c", "bigint", "sum", F.count(e))]
    if f.kind == "avg":
        return [(f"{n}__s", "double", "sum", F.sum(e.cast("double"))), (f"{n}__c", "bigint", "sum", F.count(e))]
    if f.kind == "max":
        return [(f"{n}__m", f.dtype, "max", F.max(e))]
    rows = (f"{n}__n", "bigint", "sum", F.count(F.lit(1)))
    if f.kind == "share":
        return [(f"{n}__s", "bigint", "sum", F.count_if(e)), rows]
    if f.kind == "distinct":
        return [(f"{n}__d", "bigint", "sum", None), rows]
    raise ValueError(f.kind)


def _all_state() -> list[tuple[str, str, str, Column | None]]:
    return [c for r in ROLLUP_ORDER for f in ROLLUPS[r][1] for c in _state_columns(f)]


def partial_state(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Mergeable aggregates of some history rows: one row per applicant and source.

    Sources may be missing from ``histories``; their columns are NULL.
    """
    parts = []
    for r, rows in histories.items():
        own = {n: agg.cast(t).alias(n) for f in ROLLUPS[r][1] for n, t, _, agg in _state_columns(f) if agg is not None}
        found = rows.groupBy(KEY).agg(*own.values())
        parts.append(found.select(KEY, *[F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t, _, _ in _all_state()]))
    return reduce(DataFrame.unionByName, parts)


def distinct_ids(histories: Mapping[str, DataFrame]) -> DataFrame | None:
    """(applicant, feature, id) of the features that count distinct ids, each once."""
    parts = [
        rows.select(KEY, F.lit(f.name).alias("feature"), f.expr().cast("bigint").alias("id")).where("id is not null")
        for r, rows in histories.items()
        for f in ROLLUPS[r][1]
        if f.kind == "distinct"
    ]
    return reduce(DataFrame.unionByName, parts).distinct() if parts else None


def id_state(new_ids: DataFrame) -> DataFrame:
    """The state that ids add which weren't seen before; rows as of :func:`partial_state`."""
    counts = {
        f"{f.name}__d": F.count_if(F.col("feature") == f.name).alias(f"{f.name}__d")
        for r in ROLLUP_ORDER for f in ROLLUPS[r][1] if f.kind == "distinct"
    }
    found = new_ids.groupBy(KEY).agg(*counts.values())
    return found.select(KEY, *[F.col(n) if n in counts else F.lit(None).cast(t).alias(n) for n, t, _, _ in _all_state()])


def merge_state(state: DataFrame, by: list[str]) -> DataFrame:
    """Several state rows per applicant combined into one."""
    return state.groupBy(*by).agg(*[(F.sum if how == "sum" else F.max)(n).alias(n) for n, _, how, _ in _all_state()])


def finish_state(state: DataFrame) -> DataFrame:
    """Merged state with the 32 features beside it."""
    out = {}
    for f in (f for r in ROLLUP_ORDER for f in ROLLUPS[r][1]):
        n = f.name
        if f.kind == "count":
            v = F.col(f"{n}__c")
        elif f.kind == "avg":
            v = F.when(F.col(f"{n}__c") > 0, F.col(f"{n}__s") / F.col(f"{n}__c"))
        elif f.kind == "max":
            v = F.col(f"{n}__m")
        elif f.kind == "share":
            v = F.col(f"{n}__s") / F.col(f"{n}__n")
        else:
            v = F.when(F.col(f"{n}__n") > 0, F.coalesce(f"{n}__d", F.lit(0)))
        out[n] = v.cast(f.dtype)
    return state.withColumns(out)
