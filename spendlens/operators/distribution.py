"""Exact quantiles and moments for groups of any size.

`build_distribution` and `build_bucketed_distribution` compute a distributed cumulative frequency table per group.
The other functions are aggregate expressions over that table, each with a constant-size buffer::

    build_bucketed_distribution(values, ["feature"], [0.5]).groupBy("feature").agg(median(), mean())
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.arithmetic import to_integer_ratio, integer_divide
from spendlens.operators.ordering import with_running_totals
from spendlens.operators.skew import join_lookup
from spendlens.runtime import checkpoint

# Buckets are uniform in the 16th root: about 1% wide at any magnitude, and roughly 30,000 over the bigint range.
_BUCKET_SQL = "signum(value) * rint(1024 * sqrt(sqrt(sqrt(sqrt(abs(value))))))"
_BUCKET_CENTRE_SQL = "signum(band) * pow(band / 1024, 16)"


def build_distribution(tallies: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add cumulative counts to each group's distinct ``value`` rows, weighted by ``copies``. Nulls are not counted."""
    return _with_cumulative_counts(tallies.withColumn("spread", F.lit(0.0)), group_cols)


def build_bucketed_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    fractions: Iterable[float],
    pools: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build a much cheaper form of `build_distribution`, exact only for moments and the quantiles in ``fractions``.

    The first pass builds a histogram with narrow buckets. The second counts individual values only in buckets that
    contain a requested quantile; every other bucket remains one row. ``df`` is scanned twice, but very little of it
    is shuffled. Duplicate rows are allowed, ``copies`` is optional, and any additional columns are summed.

    For overlapping groups, ``pools`` maps a group column to the array of groups that its value rolls up into. Only
    the aggregated counts are replicated, so all groups share the same two passes.
    """
    if "copies" not in df.columns:
        df = df.withColumn("copies", F.lit(1))
    count_cols = [
        column for column in df.columns if column not in (*group_cols, "value")
    ]
    sums = [F.sum(column).alias(column) for column in count_cols]
    bucketed = df.withColumn("value", F.col("value").cast("double")).withColumn(
        "band", F.expr(_BUCKET_SQL)
    )
    keys, pools = [*group_cols, "band"], pools or {}
    histogram = (
        bucketed.withColumn("offset", F.expr(f"value - {_BUCKET_CENTRE_SQL}"))
        .groupBy(*keys)
        .agg(
            *sums,
            F.expr("sum(offset * copies) AS offsets"),
            F.expr("sum(offset * offset * copies) AS squares"),
        )
        .transform(_roll_up_counts, keys, pools)
    )

    window = Window.partitionBy(*group_cols)
    non_null_count = F.sum(F.when(F.col("band").isNotNull(), F.col("copies")))
    # A margin of two positions covers every rounding rule for a quantile's position.
    contains_quantile = " OR ".join(
        f"size * {q}D BETWEEN reached - copies - 2 AND reached + 2" for q in fractions
    )
    buckets = checkpoint(
        histogram.withColumns(
            {
                "reached": non_null_count.over(window.orderBy("band")),
                "size": non_null_count.over(window),
            }
        ).selectExpr(
            *group_cols,
            *count_cols,
            "band",
            f"{_BUCKET_CENTRE_SQL} + offsets / copies AS value",
            "greatest(squares - offsets * offsets / copies, 0) AS spread",
            f"coalesce({contains_quantile}, false) AS wanted",
        )
    )
    target_buckets = buckets.filter("wanted").select(*keys)
    if pools:
        prefilter_keys = target_buckets.drop(*pools)
        candidates = join_lookup(
            bucketed,
            prefilter_keys,
            prefilter_keys.columns,
            "left_semi",
            match_nulls=True,
        )
        bucketed = _roll_up_counts(
            candidates.groupBy(*keys, "value").agg(*sums), [*keys, "value"], pools
        )
    target_rows = join_lookup(
        bucketed, target_buckets, keys, "left_semi", match_nulls=True
    )
    exact_counts = target_rows.groupBy(*group_cols, "value").agg(
        *sums, F.lit(0.0).alias("spread")
    )
    return _with_cumulative_counts(
        exact_counts.unionByName(buckets.filter("NOT wanted").drop("band", "wanted")),
        group_cols,
    )


def _roll_up_counts(
    tallies: DataFrame, keys: Sequence[str], pools: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into the groups that it rolls up into and re-aggregate the counts."""
    sums = [
        F.sum(column).alias(column) for column in tallies.columns if column not in keys
    ]
    for group_col, target_groups in pools.items():
        tallies = (
            tallies.withColumn(group_col, F.explode(target_groups))
            .groupBy(*keys)
            .agg(*sums)
        )
    return tallies


def _with_cumulative_counts(tallies: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the cumulative count ``reached``. ``spread`` holds the sum of squared deviations within a row."""
    value, frequency = F.col("value"), F.col("copies")
    measures = {
        "reached": F.when(value.isNotNull(), frequency),
        "mass": value.cast("double") * frequency,
    }
    return with_running_totals(tallies, group_cols, [value], measures)


def size() -> Column:
    """Return the number of non-null values."""
    return F.coalesce(F.max("reached_total"), F.lit(0))


def value_at(position: Column) -> Column:
    """Return the value at a zero-based sorted position, which may depend on the group size ``reached_total``."""
    return F.min(F.when(F.col("reached") > position, F.col("value").cast("double")))


def quantile(fraction: float) -> Column:
    """Return the quantile, linearly interpolated between adjacent values."""
    numerator, denominator = to_integer_ratio(fraction)
    scaled_position = (F.col("reached_total") - 1) * numerator
    lower = value_at(integer_divide(scaled_position, denominator))
    upper = value_at(integer_divide(scaled_position + (denominator - 1), denominator))
    return lower + (upper - lower) * F.max(scaled_position % denominator / denominator)


def median() -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    return quantile(0.5)


def is_constant() -> Column:
    """Return whether all values are equal, or null if there are no values."""
    return F.min("value") == F.max("value")


def mean() -> Column:
    """Return the mean, with no rounding error when all values are equal."""
    return F.when(is_constant(), F.min("value").cast("double")).otherwise(
        F.max(_group_mean())
    )


def sum_squared_deviations() -> Column:
    """Return the sum of squared deviations from the mean: exactly 0 if all values are equal, null if there are none."""
    sum_of_squares = F.sum(
        F.pow(F.col("value") - _group_mean(), 2) * F.col("copies") + F.col("spread")
    )
    return F.when(is_constant(), 0.0).otherwise(sum_of_squares)


def sample_stddev() -> Column:
    """Return the sample standard deviation, or null if there are fewer than two values."""
    return F.sqrt(F.try_divide(sum_squared_deviations(), size() - 1))


def _group_mean() -> Column:
    return F.try_divide("mass_total", "reached_total")
