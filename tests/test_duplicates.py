"""Tests for duplicate detection, including spelling variant normalization and resend classification."""

from decimal import Decimal

from tallygraph.plans import csv_exports, duplicates
from tests import tables
from tests.comparison import sorted_rows


def test_pos_matching_ignores_case_whitespace_and_unicode_form_but_not_accents(
    spark, tmp_path
):
    composed, decomposed = "CAFÉ-1", "CAFÉ-1"
    spellings = [
        composed,
        composed,
        decomposed,
        " café-1\n",
        "CAFE-1",
        "CAFÉ-01",
        None,
        "",
    ]
    data_dir = tables.write(
        tmp_path, invoices=[(key, None, pos) for key, pos in enumerate(spellings)]
    )
    variants_df = duplicates.pos_spellings(spark, data_dir)
    assert sorted_rows(variants_df) == [
        (" café-1\n", composed, 1),
        (decomposed, composed, 1),
    ]


def test_id_matching_ignores_leading_zeros(spark, tmp_path):
    data_dir = tables.write(
        tmp_path,
        invoice_nodes=[(key, None, None) for key in ("007", "7", "70", "00", "0", "")],
    )
    assert sorted_rows(duplicates.lookalike_invoice_ids(spark, data_dir)) == [
        ("00", "0"),
        ("007", "7"),
    ]


def test_resends_are_classified_against_previous_submission(spark, tmp_path):
    issue_dates = ["no day", "no day", "2025-01-01", "2025-01-02", "2025-01-32"]
    submissions = [
        (seq, tables.BASE_TIMESTAMP, "a", issued, None, None)
        for seq, issued in enumerate(issue_dates)
    ]
    classified_df = duplicates.classify_resends(
        spark, tables.write(tmp_path, invoice_documents=submissions)
    )
    assert sorted_rows(classified_df.select("seq", "kind")) == [
        (1, "exact"),
        (2, "corrected"),
        (3, "changed"),
        (4, "invalid"),
    ]


def test_double_billing_ignores_item_order_but_not_counts_or_price_quantity_pairs(
    spark, tmp_path
):
    baskets = [[(2, 3), (5, 1)], [(5, 1), (2, 3)], [(3, 2), (1, 5)]]
    baskets += [[(2, 1), (5, 3)], [(2, 3), (2, 3)], [(5, 1), (5, 1)]]
    lines = [
        (invoice_id, price, quantity)
        for invoice_id, basket in enumerate(baskets)
        for price, quantity in basket
    ]
    items = [
        (key, invoice_id, float(price), Decimal(quantity))
        for key, (invoice_id, price, quantity) in enumerate(lines)
    ]
    data_dir = tables.write(
        tmp_path,
        invoices=[(key, None, None) for key in range(len(baskets))],
        invoice_items=items,
    )
    assert sorted_rows(duplicates.double_billed_invoices(spark, data_dir)) == [
        (1, 0, 2, 2)
    ]


def test_duplicate_keys_conflict_only_when_values_differ(spark, tmp_path):
    raw_lines = [
        "7,2025-01-01,",
        '" 007",2025-01-01,',
        '7,2025-01-02,""',
        "7,no day,b",
        ",2025-01-01,a",
        ",2025-01-02,b",
    ]
    lines = [
        (export_id, "invoices.csv", 2, text) for export_id, text in enumerate(raw_lines)
    ]
    conflicts_df = csv_exports.conflicting_lines(
        spark, tables.write(tmp_path, csv_lines=lines)
    )
    assert sorted_rows(conflicts_df) == [
        (2, "invoices.csv", 2, 7, 0, 2, "issue_date,pos")
    ]
