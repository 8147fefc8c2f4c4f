"""Point-in-time card profiles, built from the payments received before each cutoff.

For cards with few cutoffs, payments are replicated once per cutoff. For cards with many, replication would cost
O(cutoffs * payments), so running totals are computed once over the payment timeline and read at each cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spendlens.columns import AMOUNT_COL, CARD_COL, DISTINCT_FEATURES, RATIO_FEATURES
from spendlens.functions.arithmetic import divide_or_zero, sum_or_zero, integer_divide
from spendlens.functions.payments import month_start
from spendlens.operators.ordering import with_running_totals, with_rank
from spendlens.operators.profiles import (
    PROFILE_INPUT_COLUMNS,
    CardPayments,
    get_amount_quantile_indices,
    derive_features,
)
from spendlens.operators.skew import (
    find_hot_keys,
    can_broadcast,
    join_lookup,
    split_by_keys,
)
from spendlens.runtime import checkpoint

CUTOFF_COL = "cutoff"
# Maximum replication factor for a payment; cards with more cutoffs use running totals instead.
MAX_REPLICATED_CUTOFFS = 16

_PROFILE_KEYS = [CARD_COL, CUTOFF_COL]
_FAN_OUT = 32


def build_profiles_as_of(
    enriched: DataFrame, cutoffs: DataFrame, few_cutoffs: int = MAX_REPLICATED_CUTOFFS
) -> DataFrame:
    """Build one profile per ``(card_number, cutoff)`` from the payments received strictly before the cutoff, if any."""
    payments = enriched.select(CARD_COL, "received_at", *PROFILE_INPUT_COLUMNS)
    cutoffs = checkpoint(cutoffs.select(*_PROFILE_KEYS).dropna().distinct())
    hot_keys = find_hot_keys(cutoffs, [CARD_COL], few_cutoffs)
    if hot_keys is None:
        return _build_profiles_by_replication(payments, cutoffs)
    regular_payments, hot_payments = split_by_keys(payments, hot_keys)
    regular_cutoffs, hot_cutoffs = split_by_keys(cutoffs, hot_keys)
    return _build_profiles_by_replication(
        regular_payments, regular_cutoffs
    ).unionByName(_build_profiles_by_running_totals(hot_payments, hot_cutoffs))


def _build_profiles_by_replication(
    payments: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    if can_broadcast(cutoffs):
        payments = payments.join(F.broadcast(cutoffs), CARD_COL, "left_semi")
    replicated = CardPayments.of(payments).join(cutoffs)
    return replicated.transform(
        lambda df: df.filter(F.col("received_at") < F.col(CUTOFF_COL))
    ).profiles(_PROFILE_KEYS)


def _build_profiles_by_running_totals(
    payments: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    payments = checkpoint(payments.withColumn("month", month_start("transaction_date")))
    # Variance from sums of squares is sensitive to rounding, so use exact decimals when amounts are integral.
    sum_type = (
        "decimal(38, 0)"
        if isinstance(payments.schema[AMOUNT_COL].dataType, IntegralType)
        else "double"
    )
    deltas = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            _compute_payment_deltas(payments, sum_type),
            _compute_distinct_count_deltas(payments),
            _compute_monthly_deltas(payments, sum_type),
        ],
    )
    totals = checkpoint(
        _with_totals_before_cutoff(deltas, cutoffs, [CARD_COL]).filter("tx_count > 0")
    )
    aggregates = totals.join(
        _compute_amount_quantiles(payments, totals), _PROFILE_KEYS, "left"
    ).withColumns(
        {
            "std_amount": _stddev_from_sums(
                "amount_count", "total_amount", "amount_squares", sum_type
            ),
            "std_monthly_amount": _stddev_from_sums(
                "active_months", "total_amount", "monthly_amount_squares", sum_type
            ),
            "std_monthly_tx": _stddev_from_sums(
                "active_months", "tx_count", "monthly_tx_squares", sum_type
            ),
            **{
                name: F.try_divide(f"{name}_present", f"{name}_known")
                for name in RATIO_FEATURES
            },
        }
    )
    return derive_features(aggregates, _PROFILE_KEYS)


def _with_totals_before_cutoff(
    deltas: DataFrame, cutoffs: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add to each cutoff row its group's sum of every measure in ``deltas`` received strictly before the cutoff."""
    measures = [
        column
        for column in deltas.columns
        if column not in (*group_cols, "received_at")
    ]
    events = deltas.groupBy(*group_cols, F.col("received_at").alias(CUTOFF_COL)).agg(
        F.lit(True).alias("is_arrival"), *(F.sum(name).alias(name) for name in measures)
    )
    timeline = cutoffs.withColumn("is_arrival", F.lit(False)).unionByName(
        events, allowMissingColumns=True
    )
    running_totals = with_running_totals(
        timeline,
        group_cols,
        [CUTOFF_COL, "is_arrival"],
        {name: F.col(name) for name in measures},
    )
    return running_totals.filter("NOT is_arrival").select(*cutoffs.columns, *measures)


def _compute_payment_deltas(payments: DataFrame, sum_type: str) -> DataFrame:
    """Compute each payment's contribution to its card's counts and sums."""
    return payments.selectExpr(
        CARD_COL,
        "received_at",
        "1 AS tx_count",
        f"int({AMOUNT_COL} IS NOT NULL) AS amount_count",
        f"{AMOUNT_COL} AS total_amount",
        f"cast({AMOUNT_COL} AS {sum_type}) * {AMOUNT_COL} AS amount_squares",
        *(f"int({flag}) AS {name}_present" for name, flag in RATIO_FEATURES.items()),
        *(
            f"int({flag} IS NOT NULL) AS {name}_known"
            for name, flag in RATIO_FEATURES.items()
        ),
    )


def _compute_distinct_count_deltas(payments: DataFrame) -> DataFrame:
    """Emit a distinct-count increment at the time each value is first received for a card."""
    distinct_cols = {**DISTINCT_FEATURES, "active_months": "month"}
    first_seen = payments.groupingSets(
        [[CARD_COL, column] for column in distinct_cols.values()],
        CARD_COL,
        *distinct_cols.values(),
    ).agg(
        F.min("received_at").alias("received_at"),
        *(
            (1 - F.grouping(column)).alias(name)
            for name, column in distinct_cols.items()
        ),
    )
    return first_seen.select(CARD_COL, "received_at", *distinct_cols)


def _compute_monthly_deltas(payments: DataFrame, sum_type: str) -> DataFrame:
    """Compute the change in the squared monthly payment count and amount at each ``received_at``."""
    events = payments.groupBy(CARD_COL, "month", "received_at").agg(
        F.count("*").alias("new_tx"), sum_or_zero(AMOUNT_COL).alias("new_amount")
    )
    increments = {name: F.col(f"new_{name}") for name in ("tx", "amount")}
    square_deltas = {
        f"monthly_{name}_squares": (2 * F.col(name).cast(sum_type) - delta) * delta
        for name, delta in increments.items()
    }
    running_totals = with_running_totals(
        events, [CARD_COL, "month"], ["received_at"], increments
    )
    return running_totals.withColumns(square_deltas).select(
        CARD_COL, "received_at", *square_deltas
    )


def _stddev_from_sums(
    count_col: str, sum_col: str, squares_col: str, sum_type: str
) -> Column:
    """Compute the sample standard deviation, centring the sum of squares before the lossy cast to double."""
    count = F.col(count_col)
    total = F.col(sum_col).cast(sum_type)
    approx_mean = divide_or_zero(F.col(sum_col).cast("double"), count).cast(sum_type)
    residual = total - approx_mean * count
    centred_squares = (F.col(squares_col) - approx_mean * (total + residual)).cast(
        "double"
    )
    squared_deviations = F.greatest(
        centred_squares - divide_or_zero(F.pow(residual, 2), count), F.lit(0.0)
    )
    return F.when(count > 1, F.sqrt(squared_deviations / (count - 1))).otherwise(0.0)


def _compute_amount_quantiles(payments: DataFrame, totals: DataFrame) -> DataFrame:
    """Find the order statistics for the median, 90th-percentile and maximum amount as of each cutoff.

    Each card's distinct amounts are ranked. A k-ary search then narrows the rank range (``band``) holding each order
    statistic until it contains a single amount. All searches advance together, one level per iteration.
    """
    amount_counts = (
        payments.filter(F.col(AMOUNT_COL).isNotNull())
        .groupBy(CARD_COL, AMOUNT_COL, "received_at")
        .count()
    )
    ranked = with_rank(
        amount_counts.select(CARD_COL, AMOUNT_COL).distinct(), [CARD_COL], [AMOUNT_COL]
    )
    amount_index = checkpoint(
        ranked.selectExpr(CARD_COL, AMOUNT_COL, "rank - 1 AS band")
    )
    amount_counts = checkpoint(
        join_lookup(amount_counts, amount_index, [CARD_COL, AMOUNT_COL]).drop(
            AMOUNT_COL
        )
    )

    count = F.col("amount_count")
    positions = {**get_amount_quantile_indices(count), "max_amount": count - 1}
    position_map = F.create_map(
        *(
            item
            for name, position in positions.items()
            for item in (F.lit(name), position)
        )
    )
    searches = totals.filter(count > 0).select(
        *_PROFILE_KEYS,
        F.explode(position_map).alias("statistic", "position"),
        F.lit(0).cast("bigint").alias("band"),
    )
    max_band = amount_index.agg(F.max("band")).first()[0] or 0
    band_widths = [1]
    while band_widths[0] * _FAN_OUT <= max_band:
        band_widths.insert(0, band_widths[0] * _FAN_OUT)
    for width in band_widths:
        searches = _narrow_search_ranges(
            searches,
            amount_counts.withColumn("band", integer_divide(F.col("band"), width)),
        )

    order_stats = join_lookup(searches, amount_index, [CARD_COL, "band"])
    return order_stats.groupBy(*_PROFILE_KEYS).agg(
        *(
            F.max(F.when(F.col("statistic") == name, F.col(AMOUNT_COL))).alias(name)
            for name in positions
        )
    )


def _narrow_search_ranges(searches: DataFrame, amount_counts: DataFrame) -> DataFrame:
    """Narrow each search to the sub-band that contains its target position."""
    first_sub_band = F.col("band") * _FAN_OUT
    sub_bands = searches.withColumn(
        "band", F.explode(F.sequence(first_sub_band, first_sub_band + (_FAN_OUT - 1)))
    )
    band_window = Window.partitionBy(*_PROFILE_KEYS, "statistic").orderBy("band")
    offset = F.sum("count").over(band_window) - F.col("count")
    band_counts = _with_totals_before_cutoff(
        amount_counts, sub_bands, [CARD_COL, "band"]
    ).withColumn("position", F.col("position") - offset)
    return band_counts.filter(F.col("position").between(0, F.col("count") - 1)).drop(
        "count"
    )
