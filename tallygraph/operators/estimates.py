"""Approximate statistics that shuffle small summaries instead of rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    rint,
    spark_partition_id,
    when,
)


def find_heavy_hitters(df: DataFrame, key: str, threshold: float) -> DataFrame:
    """Return non-null keys in more than a ``threshold`` fraction of rows, with ``estimate`` and the exact ``total``.

    Keys below half the threshold are never reported, and the estimation error is less than a quarter of it.
    Each input partition is summarized in a frequent-items sketch, whose error is a fixed fraction of the partition
    regardless of key distribution, so the errors add up to the same fraction of the table.
    """
    k = math.ceil(8 / threshold)
    max_items_tracked = math.ceil(32 / threshold)
    top_k = call_function("approx_top_k", col(key), lit(k), lit(max_items_tracked))
    keys = df.select(key).dropna()
    partials = (
        keys.withColumn("_split", spark_partition_id())
        .groupBy("_split")
        .agg(top_k.alias("top"))
    )
    estimates = (
        partials.select(inline("top"))
        .groupBy(col("item").alias(key))
        .agg(F.sum("count").alias("estimate"))
    )
    with_total = estimates.withColumn("total", keys.agg(count("*")).scalar())
    return with_total.filter(col("estimate") > 0.75 * threshold * col("total"))


def approximate_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute the ``count`` and named quantiles per group, with a relative rank error of at most ``rank_error``."""
    percentiles = percentile_approx(
        column, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    quantile_columns = (
        percentiles[index].alias(name) for index, name in enumerate(quantiles)
    )
    return df.groupBy(*group_by).agg(count(column).alias("count"), *quantile_columns)


def round_to_grid(value: Column, step: float) -> Column:
    """Round ``value`` to the nearest multiple of ``step``."""
    return rint(value / step) * step


def grid_quantiles(
    counts: DataFrame,
    group_by: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    step: float,
) -> DataFrame:
    """Compute the ``count`` and named quantiles of binned ``value`` per group, weighting each row by ``count``.

    Unlike a sketch, the result does not depend on partitioning. Each group is aggregated to one row
    per bin before sorting, so ``value`` should have a narrow range, such as a log scale.
    """
    bins = counts.groupBy(*group_by, round_to_grid(value, step).alias("_point")).agg(
        F.sum("count").alias("count")
    )
    window = Window.partitionBy(*group_by)
    cumulative = bins.filter(col("_point").isNotNull()).withColumns(
        {
            "_up_to": F.sum("count").over(window.orderBy("_point")),
            "_all": F.sum("count").over(window),
        }
    )
    quantile_columns = (
        F.min(when(col("_up_to") >= quantile * col("_all"), col("_point"))).alias(name)
        for name, quantile in quantiles.items()
    )
    return cumulative.groupBy(*group_by).agg(
        F.sum("count").alias("count"), *quantile_columns
    )
