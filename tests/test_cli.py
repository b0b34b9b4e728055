"""End-to-end CLI tests, from CSV files to a queryable graph. All records, including invalid ones, are synthetic."""

import json

import pytest

from tallygraph.cli import EXIT_DATA_ERROR, main
from tallygraph.plans.catalog import JOBS
from tests import tables
from tests.comparison import sorted_rows

pytestmark = pytest.mark.usefixtures("spark")

INVOICES_CSV = "no,date,pos\n1,2025-04-01,north\n2,2025-04-02,south\n3,,\n"
ITEMS_CSV_TEMPLATE = (
    "no,id,quantity,price\n1,10,9.5,2\n1,11,120,1\n2,12,{price},1\n3,13,4,0.5\n"
)


@pytest.fixture
def export(tmp_path):
    def write_export(items_csv: str) -> str:
        export_dir = tmp_path / "export"
        export_dir.mkdir(exist_ok=True)
        (export_dir / "invoices.csv").write_text(INVOICES_CSV)
        (export_dir / "invoice-items.csv").write_text(items_csv)
        return str(export_dir)

    return write_export


def test_failed_load_resumes_after_fix_and_is_queryable(
    spark, export, tmp_path, out_dir, capsys
):
    def run_cli(*args):
        return main(args), json.loads(capsys.readouterr().out)

    exit_code, report = run_cli(
        "load", out_dir, "--csv", export(ITEMS_CSV_TEMPLATE.format(price=""))
    )
    assert (exit_code, report["processed"], report["stopped_at"]["id"]) == (
        EXIT_DATA_ERROR,
        1,
        "2",
    )
    exit_code, report = run_cli("load", out_dir, "--staged", "--on-error", "quarantine")
    assert (exit_code, report["processed"], report["failed"]) == (0, 1, 2)
    exit_code, report = run_cli(
        "load",
        out_dir,
        "--csv",
        export(ITEMS_CSV_TEMPLATE.format(price="250")),
        "--resume",
    )
    assert (exit_code, report["skipped"], report["processed"], report["failed"]) == (
        0,
        2,
        1,
        0,
    )

    assert main(["compact", f"{out_dir}/graph"]) == 0
    _, store_status = run_cli("status", f"{out_dir}/graph")
    assert store_status["version"] == 4
    assert (
        store_status["rows"].items()
        >= {"invoice_nodes": 3, "item_nodes": 4, "belongs_to": 4}.items()
    )

    tables.add_file(
        tmp_path / "incoming",
        "invoice_changes",
        [{"seq": 1, "op": "upsert", "id": "2", "pos": "east"}],
    )
    main(["run", "upsert_invoices", f"{tmp_path}/incoming", "--out-dir", out_dir])
    main(
        [
            "run",
            "where_some",
            f"{out_dir}/graph",
            "--set",
            "where=price >= 120",
            "--result",
            f"{out_dir}/dear",
        ]
    )
    assert sorted_rows(spark.read.parquet(f"{out_dir}/dear").select("id", "pos")) == [
        ("1", "north"),
        ("2", "east"),
    ]


@pytest.mark.parametrize(
    ("line", "problem"),
    [
        ("9,14,1,1", "orphan"),
        ("1,10,1,1", "repeated_key"),
        ("1,,1,1", "null_key"),
        ("1,14,x,1", "column price"),
    ],
)
def test_constraint_violation_aborts_load_without_output(
    export, tmp_path, caplog, line, problem
):
    assert (
        main(
            [
                "load",
                str(tmp_path / "out"),
                "--csv",
                export(ITEMS_CSV_TEMPLATE.format(price="1") + line),
            ]
        )
        == EXIT_DATA_ERROR
    )
    assert f"invoice-items.csv, line 6, {problem}" in caplog.text
    assert not (tmp_path / "out").exists()


def test_parameter_types_are_inferred_from_defaults(awkward_dir, capsys):
    assert (
        main(
            [
                "run",
                "top_items",
                awkward_dir,
                "--set",
                "limit=1",
                "--set",
                "nested=true",
            ]
        )
        == 0
    )
    assert "total_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--set", "limit=many"], "must be of type int"),
        (["--set", "colour=red"], "has no parameter"),
        (["--out-dir", "somewhere"], "writes no tables"),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, options, message):
    with pytest.raises(SystemExit):
        main(["run", "top_items", "unread", *options])
    assert message in capsys.readouterr().err


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())
