"""Tests that estimates are within error bounds of exact results and models detect patterns in synthetic data."""

import csv
import json
import math
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date
from decimal import Decimal
from random import Random
from statistics import fmean, median

import pytest

from tallygraph.plans import insights, untyped
from tallygraph.sources.dataset import Dataset
from tests import tables
from tests.comparison import sorted_rows

BASE_PRICE_BY_POS = {"kiosk": 2.0, "shop": 30.0, "depot": 400.0, "": 9.0, None: 90.0}


def generate_invoices_with_outliers(seed: int = 1) -> tuple[list, list]:
    """Generate invoices and items priced around a base price per point of sale, plus a few edge-case items."""
    rng = Random(seed)
    invoices = [
        (key, rng.choice([date(2025, 3, 4), None]), rng.choice([*BASE_PRICE_BY_POS]))
        for key in range(600)
    ]
    items = [
        (
            key,
            round(BASE_PRICE_BY_POS[pos] * rng.lognormvariate(0, 0.3), 2),
            Decimal(rng.randint(1, 4)),
        )
        for key, _, pos in invoices
        for _ in range(rng.randint(1, 5))
    ]
    items += [
        (key, price, Decimal(1)) for key, price in enumerate(tables.INVALID_NUMBERS)
    ]
    items += [
        (None, None, None),
        (10**6, 5.0, Decimal(0)),
        (10, 0.0, Decimal(-1)),
        (11, -5.0, None),
    ]
    return invoices, [(item_id, *item) for item_id, item in enumerate(items)]


@pytest.fixture(scope="module")
def shops_dir(tmp_path_factory):
    invoices, items = generate_invoices_with_outliers()
    return tables.write(
        tmp_path_factory.mktemp("shops"), invoices=invoices, invoice_items=items
    )


def is_finite(value):
    return value is not None and math.isfinite(value)


def test_finds_large_invoices_when_key_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    rng = Random(1)
    item_counts = {-1: 40_000, 2**40: 400, -3: 330, -4: 150, -5: 90}
    keys = [*range(120_000), *Counter(item_counts).elements(), *[None] * 5000]
    rng.shuffle(keys)
    for file_keys in (keys[::2], keys[1::2]):
        tables.add_file(
            tmp_path, "invoice_items", [{"invoice_id": key} for key in file_keys]
        )

    total_items = len(keys) - 5000
    large_invoices = {
        row.invoice_id: row
        for row in insights.approx_large_invoices(spark, str(tmp_path)).collect()
    }
    assert {
        key for key, count in item_counts.items() if count > 0.002 * total_items
    } == large_invoices.keys()
    for key, row in large_invoices.items():
        assert abs(row.item_estimate - item_counts[key]) <= 0.001 * total_items
        assert row.total_items == total_items


@pytest.mark.parametrize("folder", ["awkward_dir", "shops_dir", "sample_dir"])
def test_price_quantiles_are_within_rank_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pos_by_invoice = {
        row["id"]: row["pos"] for row in tables.read(data_dir, "invoices")
    }
    prices_by_pos = defaultdict(list)
    for item in tables.read(data_dir, "invoice_items"):
        if item["invoice_id"] in pos_by_invoice and is_finite(item["price"]):
            prices_by_pos[pos_by_invoice[item["invoice_id"]]].append(item["price"])

    rows = insights.approx_price_quantiles(spark, data_dir).collect()
    assert {row.pos: row.item_count for row in rows} == {
        pos: len(prices) for pos, prices in prices_by_pos.items()
    }
    for row in rows:
        prices = sorted(prices_by_pos[row.pos])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * len(prices))
            max_rank = math.ceil((quantile + 0.005) * len(prices))
            assert estimate in prices[max(min_rank - 1, 0) : max_rank]


def test_distinct_estimates_compare_numbers_by_value_and_distinguish_json_types(
    spark, tmp_path
):
    mixed_values = [
        "2",
        "2.0",
        "20e-1",
        '"2"',
        '"\\u0032"',
        "true",
        '"true"',
        "0",
        "-0.0",
        "0.1",
        "1e-1",
        "null",
        "[2]",
        "{}",
    ]
    large_integers = ["9007199254740992", "9007199254740993"]
    nodes = [
        (["B", "A", "B"], json.dumps({"key": str(n), "few": n % 7}))
        for n in range(30_000)
    ]
    nodes += [
        ([], f'{{"a.b": {value}}}') for value in mixed_values + large_integers
    ] + [([], "[]"), (["C"], '{"gone": null}')]
    data_dir = tables.write(
        tmp_path, raw_nodes=[(node_id, *node) for node_id, node in enumerate(nodes)]
    )
    assert sorted_rows(untyped.approx_property_distincts(spark, data_dir)) == [
        ("", "a.b", 13, 8),
        ("A:B", "few", 30_000, 7),
        ("A:B", "key", 30_000, pytest.approx(30_000, rel=0.03)),
    ]


def test_detects_exports_with_swapped_columns(spark, tmp_path):
    _, unseen_items = generate_invoices_with_outliers(seed=2)
    lines, swapped_by_export = [], {}
    for export_id in range(20):
        swapped_by_export[export_id] = export_id % 4 == 0
        pairs = [
            (qty, price) if swapped_by_export[export_id] else (price, qty)
            for *_, price, qty in unseen_items[export_id * 30 :][:30]
        ]
        # The last four lines are synthetic invalid records that yield no price/quantity pair.
        raw_lines = [
            "header",
            *(f'1,1," {a}",{b}e0' for a, b in pairs),
            "1,1,NaN,2",
            "1,1,,2",
            '1,1,"2,3',
            "1,2,3",
        ]
        lines += [
            (export_id, "invoice-items.csv", line_no, text)
            for line_no, text in enumerate(raw_lines, 1)
        ]
    data_dir = tables.write(
        tmp_path, invoice_items=generate_invoices_with_outliers()[1], csv_lines=lines
    )

    predictions_df = insights.detect_swapped_columns(spark, data_dir).select(
        "export_id", "pair_count", "swapped"
    )
    assert sorted_rows(predictions_df) == [
        (export_id, 30, is_swapped)
        for export_id, is_swapped in swapped_by_export.items()
    ]


def test_swap_detection_agrees_with_integer_frequency_heuristic_on_sample_exports(
    spark, sample_dir
):
    integer_count_diff = defaultdict(int)
    for line in tables.read(sample_dir, "csv_lines"):
        fields = next(csv.reader([line["line_text"]]), [])
        if line["file_name"] == "invoice-items.csv" and len(fields) == 4:
            with suppress(ValueError):
                integer_count_diff[line["export_id"]] += (
                    float(fields[2]).is_integer() - float(fields[3]).is_integer()
                )
    predictions = (
        insights.detect_swapped_columns(spark, sample_dir)
        .filter("pair_count >= 30")
        .collect()
    )
    assert {row.swapped for row in predictions} == {True, False}
    assert sum(
        row.swapped == (integer_count_diff[row.export_id] > 0) for row in predictions
    ) >= 0.9 * len(predictions)


@pytest.mark.parametrize(
    ("folder", "error_share"),
    [("shops_dir", 0.4), ("small_dir", 0.9), ("sample_dir", 0.9)],
)
def test_suggested_prices_outperform_median_baseline_on_held_out_items(
    spark, request, out_dir, folder, error_share
):
    data_dir = request.getfixturevalue(folder)
    prices = {
        item["id"]: item["price"] for item in tables.read(data_dir, "invoice_items")
    }
    training_prices = {
        key: price for key, price in prices.items() if is_finite(price) and key % 5
    }
    rows = insights.suggest_missing_prices(spark, data_dir, out_dir).collect()
    assert sorted(row.id for row in rows) == sorted(
        prices.keys() - training_prices.keys()
    )
    assert all(is_finite(row.suggested_price) for row in rows)
    assert all(
        (row.item_role == "held_out")
        == is_finite(prices[row.id])
        == (row.price is not None)
        for row in rows
    )

    held_out = [row for row in rows if row.item_role == "held_out"]
    median_price = median(training_prices.values())
    model_mae = fmean(abs(row.price - row.suggested_price) for row in held_out)
    baseline_mae = fmean(abs(row.price - median_price) for row in held_out)
    assert model_mae < error_share * baseline_mae
    report = Dataset(spark, f"{out_dir}/price_suggestions").report
    assert report == pytest.approx(
        {"held_out_error": model_mae, "baseline_error": baseline_mae}, rel=0.01
    )


def test_held_out_prices_do_not_influence_suggestions(spark, shops_dir, tmp_path):
    invoices, items = generate_invoices_with_outliers()
    perturbed_items = [
        (key, invoice_id, 1e6 if key % 5 == 0 else price, quantity)
        for key, invoice_id, price, quantity in items
    ]
    original_suggestions, perturbed_suggestions = (
        sorted_rows(
            insights.suggest_missing_prices(spark, data_dir).select(
                "id", "suggested_price"
            )
        )
        for data_dir in (
            shops_dir,
            tables.write(tmp_path, invoices=invoices, invoice_items=perturbed_items),
        )
    )
    assert original_suggestions == perturbed_suggestions


def test_suggested_price_defaults_to_zero_without_training_data(spark, tmp_path):
    data_dir = tables.write(
        tmp_path, invoice_items=[(5, None, 3.0, None), (6, None, None, None)]
    )
    suggestions_df = insights.suggest_missing_prices(spark, data_dir)
    assert sorted_rows(suggestions_df) == [
        (5, "held_out", 3.0, 0.0),
        (6, "missing", None, 0.0),
    ]


def test_flags_mistyped_prices_as_outliers_per_point_of_sale(spark, tmp_path):
    invoices, items = generate_invoices_with_outliers()
    # A kiosk price missing its decimal point is still well below a typical depot price.
    factors = {key: 100 if key % 2 else 0.01 for key in range(101, 1500, 71)}
    factor_by_invoice = {
        invoice_id: factors[key] for key, invoice_id, *_ in items if key in factors
    }
    items = [
        (key, invoice_id, price and price * factors.get(key, 1), quantity)
        for key, invoice_id, price, quantity in items
    ]
    data_dir = tables.write(tmp_path, invoices=invoices, invoice_items=items)

    rows = insights.unusual_invoice_scores(spark, data_dir).collect()
    assert {row.id for row in rows} == set(range(600)) - {0, 1, 2, 3, 11}
    flagged = {row.id: row.reason for row in rows if row.unusual}
    expected = {
        key: "highest_price" if factor > 1 else "lowest_price"
        for key, factor in factor_by_invoice.items()
    }
    assert expected.items() <= flagged.items()
    assert len(flagged) - len(expected) <= 0.01 * len(rows)


def test_flags_barcode_entered_as_quantity_but_not_bulk_purchases(spark, tmp_path):
    invoices, items = generate_invoices_with_outliers()
    quantities = {key: Decimal(300 + key % 500) for key in range(100, 1500, 60)} | {
        777: Decimal(40_123_456)
    }
    items = [
        (key, invoice_id, price, quantities.get(key, quantity))
        for key, invoice_id, price, quantity in items
    ]
    scores_df = insights.unusual_invoice_scores(
        spark, tables.write(tmp_path, invoices=invoices, invoice_items=items)
    )
    assert sorted_rows(
        scores_df.filter("unusual and reason = 'highest_quantity'").select("id")
    ) == [(items[777][1],)]
