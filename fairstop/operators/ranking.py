"""Exact ranks, medians and tiers without a single-partition sort of the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fairstop.operators.joins import lookup_join
from fairstop.sources.scratch import materialize

TIERS = ("Low", "Medium", "High")

_BUCKETS_PER_DOUBLING = 1024
_MAX_DOUBLINGS = 64


def value_bucket() -> Column:
    """Map `value` to a narrow, order-preserving log-scale bucket. There are at most 4 * 64 * 1024 buckets."""
    magnitude = f"greatest(-{_MAX_DOUBLINGS}, least({_MAX_DOUBLINGS}, log2(abs(value)))) + {_MAX_DOUBLINGS}"
    return F.expr(
        f"floor(nanvl(signum(value), 1) * ({magnitude}) * {_BUCKETS_PER_DOUBLING})"
    )


def with_running_totals(
    df: DataFrame, amount_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `<amount>_below`, the sum over smaller values, and `<amount>_total` for each of `amount_columns`.

    `df` must have one row per `by` and `value`. Running sums are computed within buckets, so only the bucket
    totals are processed in a single task, regardless of table size.
    """

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    group_window = Window.partitionBy(*by)
    bucket_window = Window.partitionBy(*by, "_bucket").orderBy("value")
    bucketed = df.withColumn("_bucket", value_bucket())
    bucket_totals = bucketed.groupBy(*by, "_bucket").agg(
        *(F.sum(name).alias(name) for name in amount_columns)
    )
    offsets = bucket_totals.select(
        *by,
        "_bucket",
        *(
            sum_preceding(name, group_window.orderBy("_bucket")).alias(
                f"{name}_earlier"
            )
            for name in amount_columns
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in amount_columns
        ),
    )
    running_sums = bucketed.withColumns(
        {
            f"{name}_within": sum_preceding(name, bucket_window)
            for name in amount_columns
        }
    )
    return running_sums.join(
        offsets if by else F.broadcast(offsets), [*by, "_bucket"]
    ).selectExpr(
        *df.columns,
        *(f"{name}_earlier + {name}_within AS {name}_below" for name in amount_columns),
        *(f"{name}_total" for name in amount_columns),
    )


def compute_distribution(
    df: DataFrame, value: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct non-null `value` with its row count (`ties`), the count `below` it and the `total`.

    Ties are partially aggregated before the shuffle, so a very frequent value does not cause skew.
    """
    values = df.select(*by, value.alias("value")).filter("value IS NOT NULL")
    counts = with_running_totals(
        values.groupBy(*by, "value").agg(F.count("*").alias("ties")), ["ties"], by
    )
    return counts.withColumnsRenamed({"ties_below": "below", "ties_total": "total"})


def median_of_distribution() -> Column:
    """Aggregate `compute_distribution` output to the exact median, averaging the middle two for an even count."""
    lower = "max(CASE WHEN below <= (total - 1) DIV 2 THEN value END)"
    upper = "max(CASE WHEN below <= total DIV 2 THEN value END)"
    return F.expr(f"({lower} + {upper}) / 2")


def gini_of_distribution() -> Column:
    """Aggregate `compute_distribution` output to the Gini coefficient, or null if the mean is 0.

    Each value's rank determines how many rows are smaller and larger, which gives the sum of all pairwise
    differences without a self-join.
    """
    return F.expr(
        "try_divide(sum(double(value) * ties * (2 * below + ties - total)), sum(double(value) * ties * total))"
    )


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the median of the non-null values of `column`, or None if there are none."""
    return (
        compute_distribution(df, F.col(column)).agg(median_of_distribution()).first()[0]
    )


def with_tier(df: DataFrame, value: Column, only: str | None = None) -> DataFrame:
    """Add `service_quality_tier`, the tertile of `value` by percent rank. If `only` is set, filter to that tier.

    Ties share a tier, and a single row is 'Low'. Only the two thresholds are applied to the rows, as a scalar subquery.
    """
    if only not in (None, *TIERS):
        raise ValueError(f"The tier must be one of {TIERS}, not {only!r}.")
    df = materialize(df)
    thresholds = compute_distribution(df, value).selectExpr(
        """named_struct(
             'medium', min(CASE WHEN below > 0 AND 3 * below >= total - 1 THEN value END),
             'high', min(CASE WHEN below > 0 AND 3 * below >= 2 * (total - 1) THEN value END))"""
    )
    tier = (
        F.when(value >= F.col("_cuts.high"), "High")
        .when(value >= F.col("_cuts.medium"), "Medium")
        .otherwise("Low")
    )
    tiered = (
        df.withColumn("_cuts", thresholds.scalar())
        .withColumn("service_quality_tier", tier)
        .drop("_cuts")
    )
    return (
        tiered if only is None else tiered.filter(F.col("service_quality_tier") == only)
    )


def with_priority(df: DataFrame, column: str, top: int | None = None) -> DataFrame:
    """Add `priority`, the descending rank by `column` with gaps after ties. If `top` is set, keep ranks up to it."""
    df = materialize(df)
    ranks = compute_distribution(df, F.col(column)).selectExpr(
        f"value AS {column}", "total - below - ties + 1 AS priority"
    )
    ranked = lookup_join(df, ranks, column).select(*df.columns, "priority")
    return ranked if top is None else ranked.filter(F.col("priority") <= top)
