"""Model typical prices and quantities to detect anomalies in data that passes schema validation.

Every model is a small set of grouped statistics, so fitting is an aggregation and scoring is a join.
No model depends on how the rows are partitioned, so results are deterministic.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    map_from_entries,
    posexplode,
    rint,
    signum,
    sqrt,
    struct,
    when,
)

from tallygraph.functions.scalars import null_as_false, is_finite, named
from tallygraph.operators.estimates import grid_quantiles, round_to_grid
from tallygraph.operators.keyed import lookup
from tallygraph.workspace import materialize

# Log-scale statistics have a resolution of one percent.
_LOG_STEP = 0.01

# Maximum log value converted back to a price, slightly below the point where doubles overflow.
_MAX_LOG = 700.0

# Shrinkage priors: a group with this many rows weights its own and the global statistic equally.
# Smaller groups are shrunk further towards the global statistic.
_PRIOR_ROWS = 2
_PRIOR_ROWS_FOR_SPREAD = 20
_PRIOR_ROWS_FOR_TAIL = 1000

# The interquartile range and 99th percentile of a standard normal distribution, and the minimum spread of a measure.
_NORMAL_IQR = 1.349
_NORMAL_TAIL = 2.326
_MIN_SPREAD = 0.25

_CENT = 0.01
_MEDIAN = {"median": 0.5}
_QUANTILES = {"low": 0.25, "centre": 0.5, "high": 0.75, "tail": 0.99}


def log_scale(value: Column) -> Column:
    """Apply a signed log transform: logarithmic above a few cents, but also defined for zero and negative values."""
    return signum(value) * (log(F.abs(value) + _CENT) - log(lit(_CENT)))


def bucket_quantity(quantity: Column) -> Column:
    """Bucket quantities by magnitude, with two buckets per power of two."""
    return rint(2 * log2(F.abs(quantity))).cast("int")


@dataclass(frozen=True, eq=False)
class PriceModel:
    """A baseline log price plus one table of ``effect`` values per factor column."""

    level: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, items: DataFrame, factors: Sequence[str]) -> "PriceModel":
        """Fit to the finite ``price`` column with one sweep of median polish, strongest factor first.

        Medians minimise the absolute error and are robust to vouchers and mistyped prices. The items are scanned
        once to build a histogram by factor combination and rounded price, and the sweep runs on that histogram.
        """
        log_price = round_to_grid(log_scale(col("price")), _LOG_STEP).alias("log_price")
        histogram = materialize(items.groupBy(*factors, log_price).count())
        global_stats = grid_quantiles(
            histogram, [], col("log_price"), _MEDIAN, _LOG_STEP
        ).first()
        model = cls(global_stats.median or 0.0, {})

        residual = col("log_price") - col("expected")
        effect = col("median") * col("count") / (col("count") + _PRIOR_ROWS)
        for factor in factors:
            medians = grid_quantiles(
                model.expect(histogram), [factor], residual, _MEDIAN, _LOG_STEP
            )
            effects = materialize(medians.select(factor, effect.alias("effect")))
            model = cls(model.level, {**model.effects, factor: effects})
        return model

    def expect(self, items: DataFrame) -> DataFrame:
        """Add the ``expected`` log price. Null is treated as a factor level, and unseen levels have no effect."""
        items = items.withColumn("expected", lit(self.level))
        for factor, effects in self.effects.items():
            items = lookup(items, effects, factor, "left", nulls_match=True)
            items = items.withColumn(
                "expected", col("expected") + coalesce("effect", lit(0.0))
            ).drop("effect")
        return items

    def suggest(self, items: DataFrame) -> DataFrame:
        """Add a finite ``suggested_price``, rounded to cents."""
        expected = col("expected")
        cents = signum(expected) * expm1(least(F.abs(expected), lit(_MAX_LOG)))
        return (
            self.expect(items)
            .withColumn("suggested_price", rint(cents) / 100)
            .drop("expected")
        )


def compute_swap_scores(
    training_pairs: DataFrame, pairs: DataFrame, group_key: str
) -> DataFrame:
    """Return each group's ``pair_count`` and ``swap_score``, the confidence that price and quantity are swapped.

    A naive Bayes model of each number's cents and magnitude is fitted on ``training_pairs``, which must not be
    swapped. A group's log odds are divided by the square root of its size, since its rows are not independent.
    """
    in_price, odds = col("in_price"), col("odds")
    valid_training_pairs = training_pairs.filter(
        null_as_false(is_finite(col("price"))) & col("quantity").isNotNull()
    )
    # Cast to decimal so that sums of log odds are exact and independent of row order.
    log_odds = log((count_if(in_price) + 1) / (count_if(~in_price) + 1)).cast(
        "decimal(8,6)"
    )
    model = (
        _extract_features(valid_training_pairs)
        .groupBy("trait")
        .agg(log_odds.alias("odds"))
    )
    # Safe to broadcast: the model has one row per feature value, at most 101 for cents and 60 for magnitudes.
    scored_features = _extract_features(pairs, group_key).join(
        broadcast(model), "trait", "left"
    )

    swap_log_odds = coalesce(F.sum(when(in_price, -odds).otherwise(odds)), lit(0))
    pair_count = count_if(col("place") == 0)
    score = 1 / (1 + exp(-swap_log_odds / sqrt(pair_count)))
    return scored_features.groupBy(group_key).agg(
        pair_count.alias("pair_count"), score.alias("swap_score")
    )


def add_outlier_scores(
    df: DataFrame,
    group_key: str,
    measures: Mapping[str, Column],
    long_tailed: Collection[str] = (),
) -> DataFrame:
    """Add each row's outlier ``score`` within its group, and the measure that produced it as ``reason``.

    The score is the largest positive deviation of any of the log-scale ``measures`` from the group median, as a robust
    z-score; negate a measure to detect low outliers. The median and spread of small groups are shrunk towards the
    global values. For ``long_tailed`` measures, values up to the 99th percentile are not considered outliers.
    """

    def score_measure(name: str, value: Column) -> Column:
        baseline = col("_norms")[name]
        return struct(
            ((value - baseline["centre"]) / baseline["spread"]).alias("score"),
            lit(name).alias("reason"),
        )

    max_score = array_max(
        array(*(score_measure(name, value) for name, value in measures.items()))
    )
    baselines = _compute_group_baselines(df, group_key, measures, long_tailed)
    scored = lookup(df, baselines, group_key, nulls_match=True).withColumn(
        "_worst", max_score
    )
    score = greatest(F.round("_worst.score", 3), lit(0.0))
    return scored.select(*df.columns, score.alias("score"), "_worst.reason")


def _compute_group_baselines(
    df: DataFrame,
    group_key: str,
    measures: Mapping[str, Column],
    long_tailed: Collection[str],
) -> DataFrame:
    """Compute ``_norms`` for each group: a map from each measure to its baseline ``centre`` and ``spread``."""
    values = df.select(group_key, *named(measures)).unpivot(
        group_key, list(measures), "measure", "value"
    )
    histogram = materialize(
        values.groupBy(
            group_key, "measure", round_to_grid(col("value"), _LOG_STEP).alias("value")
        ).count()
    )
    group_stats = grid_quantiles(
        histogram, [group_key, "measure"], col("value"), _QUANTILES, _LOG_STEP
    )
    global_stats = grid_quantiles(
        histogram, ["measure"], col("value"), _QUANTILES, _LOG_STEP
    )
    # Safe to broadcast: the global statistics have one row per measure.
    joined_stats = group_stats.join(
        broadcast(global_stats.select("measure", struct(*_QUANTILES).alias("overall"))),
        "measure",
    )

    def apply_shrinkage(name: str, prior_rows: int) -> Column:
        return (col(name) * col("count") + col(f"overall.{name}") * prior_rows) / (
            col("count") + prior_rows
        )

    iqr_spread = (
        apply_shrinkage("high", _PRIOR_ROWS_FOR_SPREAD)
        - apply_shrinkage("low", _PRIOR_ROWS_FOR_SPREAD)
    ) / _NORMAL_IQR
    tail_spread = (
        apply_shrinkage("tail", _PRIOR_ROWS_FOR_TAIL)
        - apply_shrinkage("centre", _PRIOR_ROWS_FOR_TAIL)
    ) / _NORMAL_TAIL
    spread = greatest(
        iqr_spread,
        when(col("measure").isin(list(long_tailed)), tail_spread),
        lit(_MIN_SPREAD),
    )
    baseline = {"centre": apply_shrinkage("centre", _PRIOR_ROWS), "spread": spread}
    baselines_by_measure = map_from_entries(
        collect_list(struct("measure", struct(*named(baseline))))
    )
    return materialize(
        joined_stats.groupBy(group_key).agg(baselines_by_measure.alias("_norms"))
    )


def _extract_features(pairs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each pair into four ``trait`` features, indexed by ``place``: the cents and magnitude of each number."""
    features = []
    for column in ("price", "quantity"):
        abs_value = least(F.abs(col(column).cast("double")), lit(1e9))
        cents, magnitude = rint((abs_value - floor(abs_value)) * 100), -1 - floor(
            2 * log2(1 + abs_value)
        )
        in_price = lit(column == "price").alias("in_price")
        features += [
            struct(feature.cast("int").alias("trait"), in_price)
            for feature in (cents, magnitude)
        ]
    exploded = pairs.select(
        *passthrough_columns, posexplode(array(*features)).alias("place", "_trait")
    )
    return exploded.select(*passthrough_columns, "place", "_trait.*")
