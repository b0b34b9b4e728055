"""Tests for reading and writing CSV files on disk. All records are synthetic; some are intentionally malformed."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from tallygraph.models import INVOICE_GRAPH, INVOICES_CSV, ITEMS_CSV
from tallygraph.plans.upkeep import export_graph_csv
from tallygraph.sources.csv_files import BadLineError, read_csv, write_csv
from tallygraph.sources.csv_lines import read_lines
from tallygraph.sources.graph_csv import read_graph_csv, write_graph_csv
from tallygraph.sources.tables import read_invoice_graph
from tests import tables
from tests.comparison import sorted_rows
from tests.support import create_dataframe, settings

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def generate_edge_case_strings(count: int) -> list[str]:
    rng = Random(3)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '"',
        "\n",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "\t",
        "é",
        "\U0001f9fe",
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(count)]


def test_csv_fields_bind_by_position_and_quoted_empty_string_is_not_null(
    spark, tmp_path
):
    (tmp_path / "invoices.csv").write_text(
        'no,date,pos\r\n1,2025-01-10,""\r\n2,,\r\n3, 2025-01-11 ,NULL\r\n'
    )
    (tmp_path / "invoice-items.csv").write_text("no,id,quantity,price\n1,7,2,2.345")
    invoices = sorted(sorted_rows(read_csv(spark, str(tmp_path), INVOICES_CSV)))
    assert invoices == [
        (1, date(2025, 1, 10), ""),
        (2, None, None),
        (3, date(2025, 1, 11), "NULL"),
    ]
    assert sorted_rows(read_csv(spark, str(tmp_path), ITEMS_CSV)) == [
        (1, 7, 2.0, Decimal("2.35"))
    ]


def test_invalid_line_fails_csv_load(spark, tmp_path):
    # Synthetic records; the last two are intentionally invalid.
    (tmp_path / "invoice-items.csv").write_text(
        "no,id,quantity,price\n1,1,2,1e-999999999\n1,2,2,100000000\n1,3,x,1\n"
    )
    with pytest.raises(ValueError, match="line 3, column quantity: overflow"):
        read_csv(spark, str(tmp_path), ITEMS_CSV)


def test_line_numbers_are_preserved_across_splits(spark, tmp_path):
    for branch in ("north", "south"):
        (tmp_path / branch).mkdir()
        (tmp_path / branch / "invoices.csv").write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 1001))
        )
    with settings(spark, SMALL_SPLITS_CONF):
        lines_df = read_lines(spark, str(tmp_path))
    expected = [(line_no, str(line_no)) for line_no in range(1, 1001)] * 2
    assert sorted_rows(lines_df.select("line_no", "line_text")) == sorted(expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_read_across_splits(
    spark, tmp_path, cluster_like, line_end
):
    invoices = [
        (key, date(2025, 1, 2), pos)
        for key, pos in enumerate([*generate_edge_case_strings(300), "long\n" * 500])
    ]
    with open(tmp_path / "invoices.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(
            file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
        ).writerows([("no", "d", "p"), *invoices])
    with settings(spark, SMALL_SPLITS_CONF):
        assert sorted_rows(read_csv(spark, str(tmp_path), INVOICES_CSV)) == invoices


def test_unclosed_quote_error_reports_opening_line(spark, tmp_path):
    (tmp_path / "invoices.csv").write_text(
        'no,date,pos\n1,,"two\nlines"\n2,,"open\n3,,a\n'
    )
    with pytest.raises(BadLineError, match=r"line 4, column \*: layout"):
        read_csv(spark, str(tmp_path), INVOICES_CSV)


def test_malformed_quotes_do_not_corrupt_other_lines(spark, tmp_path):
    lines = [
        'no,date,"pos',
        '1,,5" nails',
        "2,,a",
        "3,,b",
        '4,,6" nails',
        '5,,"open',
        "6,,c",
        '7,,"d"',
        '8,,"open',
    ]
    (tmp_path / "invoices.csv").write_text("\n".join([*lines, '9,,"two\nlines"']))
    records = sorted_rows(
        read_lines(spark, str(tmp_path)).select("line_no", "line_text")
    )
    assert records == [*enumerate(lines, 1), (10, '9,,"two\nlines"')]


def test_export_preserves_large_multiline_field(spark, tmp_path, out_dir):
    invoices = [("1", None, 'a "quoted" line\n' * 20_000), ("2", None, "after")]
    exported_df = export_graph_csv(
        spark, tables.write(tmp_path, invoice_nodes=invoices), out_dir
    )
    assert sorted_rows(exported_df.select("node_key", "issued", "pos")) == invoices


def test_cr_only_file_is_rejected_instead_of_read_as_empty(spark, tmp_path):
    (tmp_path / "invoices.csv").write_bytes(b"no,date,pos\r1,,a\r2,,b\r")
    with pytest.raises(PySparkException, match="LF or CRLF"):
        read_csv(spark, str(tmp_path), INVOICES_CSV)


def test_csv_round_trip_preserves_rows(spark, out_dir):
    rows = [(n, None, pos) for n, pos in enumerate(generate_edge_case_strings(300))]
    invoices_df = create_dataframe(
        spark,
        "id bigint, d date, pos string",
        [*rows, (None, None, None), (-1, date.min, None)],
    )
    write_csv(invoices_df, out_dir)
    assert sorted_rows(
        read_csv(spark, out_dir, INVOICES_CSV, "part-*.csv")
    ) == sorted_rows(invoices_df)


def test_graph_export_has_typed_headers_and_is_unreadable_until_complete(
    spark, tmp_path, out_dir
):
    rows_by_table = {
        "item_nodes": [("u", "1", "7", 2.5, 1.0, None)],
        "belongs_to": [("u", "7", date(2025, 1, 2))],
    }
    graph = read_invoice_graph(
        spark, tables.write(tmp_path, invoice_nodes=[("7", None, "")], **rows_by_table)
    )
    with pytest.raises(FileNotFoundError):
        read_graph_csv(spark, out_dir, INVOICE_GRAPH)
    write_graph_csv(graph, out_dir)

    def read_exported_lines(table):
        return "".join(
            file.read_text() for file in Path(out_dir, table).glob("*.csv")
        ).splitlines()

    assert read_exported_lines("invoice_nodes") == [
        "id:ID(Invoice),issued:date,pos:string,:LABEL",
        '7,,"",Invoice',
    ]
    assert read_exported_lines("item_nodes")[1:] == [
        "u,1,7,2.5,1.0,,InvoiceItem;PGInvoice"
    ]
    edge_header = ":START_ID(InvoiceItem),:END_ID(Invoice),date:date,:TYPE"
    assert read_exported_lines("belongs_to") == [
        edge_header,
        "u,7,2025-01-02,BELONGS_TO",
    ]
