"""Approximate statistics and simple models that detect large invoices, swapped columns and price outliers pre-load."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    percentile_approx,
    trunc,
    when,
)

from tallygraph.functions.scalars import null_as_false, is_finite
from tallygraph.models import INVOICE_SOURCE, ITEMS_CSV
from tallygraph.operators.estimates import approximate_quantiles, find_heavy_hitters
from tallygraph.operators.keyed import lookup
from tallygraph.operators.plausibility import (
    PriceModel,
    log_scale,
    add_outlier_scores,
    bucket_quantity,
    compute_swap_scores,
)
from tallygraph.operators.validation import validate_source
from tallygraph.plans.common import resolve_output_folder
from tallygraph.sources.csv_files import parse_records
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.tables import read_source, read_table
from tallygraph.workspace import materialize, run_concurrently

# Hold out one in every N priced items from training to measure the prediction error.
HOLDOUT_INTERVAL = 5

# Price model features, most predictive first.
PRICE_FEATURES = ("pos", "band", "month")


def approx_large_invoices(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Estimate which invoices have more than ``share`` of all items and will therefore be staged in many chunks."""
    heavy_hitters = find_heavy_hitters(
        read_table(spark, data_dir, "invoice_items"), "invoice_id", share
    )
    return heavy_hitters.withColumnsRenamed(
        {"estimate": "item_estimate", "total": "total_items"}
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper price quantiles per point of sale, for setting outlier thresholds."""
    priced_items = _read_items_with_invoice(spark, data_dir, "inner").filter(
        is_finite(col("price"))
    )
    quantiles = approximate_quantiles(
        priced_items,
        ["pos"],
        "price",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        rank_error=0.001,
    )
    return quantiles.withColumnRenamed("count", "item_count")


def detect_swapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exports whose price and quantity columns would be swapped when loaded by position."""
    numeric_table = replace(
        ITEMS_CSV, columns={**ITEMS_CSV.columns, "quantity": "double"}
    )
    records = parse_records(
        read_table(spark, data_dir, "csv_lines"), numeric_table, ["price", "quantity"]
    )
    pairs = records.dropna(subset=["price", "quantity"])
    scores = compute_swap_scores(
        read_table(spark, data_dir, "invoice_items"), pairs, "export_id"
    )
    return scores.withColumn("swapped", col("swap_score") > 0.5)


def suggest_missing_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict missing item prices from the point of sale, quantity and month.

    Holdout items also get a prediction. The report compares their mean absolute error with a baseline that
    always predicts the median price.
    """
    price, role = col("price"), col("item_role")
    has_price = null_as_false(is_finite(price))
    items = _read_items_with_invoice(spark, data_dir, "left").select(
        "id",
        when(~has_price, "missing")
        .when(col("id") % HOLDOUT_INTERVAL == 0, "held_out")
        .alias("item_role"),
        when(has_price, price).alias("price"),
        "pos",
        bucket_quantity(col("quantity")).alias("band"),
        trunc("issue_date", "month").alias("month"),
    )
    training = items.filter(role.isNull())
    baseline = training.agg(coalesce(percentile_approx(price, 0.5), lit(0.0)))
    model, (median,) = run_concurrently(
        spark, [partial(PriceModel.fit, training, PRICE_FEATURES), baseline.first]
    )

    suggestions = model.suggest(items.filter(role.isNotNull())).select(
        "id", "item_role", "price", "suggested_price"
    )
    target = Dataset(
        spark, f"{resolve_output_folder(spark, out_dir)}/price_suggestions"
    )
    write_result = target.write(
        {"suggestions": suggestions},
        held_out_error=avg(F.abs(price - col("suggested_price"))),
        baseline_error=avg(F.abs(price - median)),
    )["suggestions"]
    target.commit(write_result.metrics)
    return write_result.rows


def unusual_invoice_scores(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Compute an outlier score for each schema-valid invoice, relative to invoices from the same point of sale.

    ``score`` is in robust standard deviations, ``reason`` names the most anomalous feature, and ``unusual``
    is true above ``threshold``. A price entered without its decimal point shows up in 'highest_price'.
    """
    price = col("node.price")
    quantity = col("node.quantity")
    positive_price = when(price > 0, price)
    aggregations = {
        "amount": F.round(F.sum(price * quantity), 2),
        "highest_price": F.max(positive_price),
        "lowest_price": F.min(positive_price),
        "highest_quantity": F.max(F.abs(quantity)),
    }
    valid_invoices = validate_source(
        *read_source(spark, data_dir), INVOICE_SOURCE, **aggregations
    ).filter("valid")
    invoice_stats = valid_invoices.select(
        col("seq").alias("id"),
        "pos",
        col("entry_count").alias("item_count"),
        *aggregations,
    )
    # Vouchers and credit notes are valid, so score magnitudes only. Only prices are checked for low outliers.
    features = {
        name: log_scale(col(name))
        for name in ("highest_price", "highest_quantity", "item_count")
    }
    features["lowest_price"] = -log_scale(col("lowest_price"))
    # Bulk purchases and invoices with many items are rare but legitimate, so treat them as long-tailed.
    scored = add_outlier_scores(
        materialize(invoice_stats),
        "pos",
        features,
        long_tailed=["highest_quantity", "item_count"],
    )
    return scored.withColumn("unusual", col("score") > threshold)


def _read_items_with_invoice(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    invoices, items = read_source(spark, data_dir)
    return lookup(
        items, invoices.withColumnRenamed("id", "invoice_id"), "invoice_id", how
    )
