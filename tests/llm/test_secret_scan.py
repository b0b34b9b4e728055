"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest

from tallygraph.llm import jobs, secret_scan
from tallygraph.llm.frames import BROADCAST_ROWS
from tallygraph.llm.secret_scan import BASE_RULES, Rule, find_secrets, redact_secrets
from tallygraph.sources import filesystem
from tallygraph.sources.dataset import Dataset
from tests import tables
from tests.comparison import sorted_rows
from tests.llm.corpus import collect_row_counts, documents, edge_case_rows
from tests.support import executed_plan, create_dataframe, settings

# Fake keys for testing.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
VERSIONS_SCHEMA = "path string, version int, text string"


def reference_secret_spans(text: str | None) -> tuple[tuple[str, int, int], ...]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.fixture
def ledger(spark, out_dir):
    return Dataset(spark, out_dir)


def test_spans_match_reference_regex_scan(spark, ledger, large_corpus):
    rng = Random(1)
    fragments = [
        "ToKeN",
        "api_key",
        "secret",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "abc",
        "Zz9+/.",
        "é\U0001f9fe",
    ]
    fragments += [HEX, HEX[:23], ACCESS, ACCESS[:19], "token="]
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for n in range(300)
    ]
    rows += [
        *edge_case_rows(),
        (50, "secret: token: abcdefgh"),
        (51, f"é {HEX}\n" * 5000),
        (None, HEX),
        *[(52, ACCESS)] * 3,
    ]
    results = find_secrets(documents(spark, rows), ledger, BASE_RULES).collect()
    expected = Counter((doc_id, reference_secret_spans(text)) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in results)
        == expected
    )


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, out_dir
):
    def run_scan(history, rules):
        ledger = Dataset(spark, out_dir)
        findings_df = find_secrets(
            create_dataframe(spark, VERSIONS_SCHEMA, history),
            ledger,
            rules,
            path=("path", "version"),
        )
        return tuple(ledger.report.values()), sorted_rows(
            findings_df.filter("size(spans) > 0").select("path", "version")
        )

    history = [("a", 1, HEX), ("a", 2, "removed"), ("copy", 1, HEX)]
    assert run_scan(history, BASE_RULES) == ((2, 6), [("a", 1), ("copy", 1)])
    history += [("a", 3, HEX)]
    assert run_scan(history, BASE_RULES) == ((0, 0), [("a", 1), ("a", 3), ("copy", 1)])
    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40)]
    assert run_scan([*history, ("b", 1, ACCESS)], stricter_rules) == (
        (3, 2 + 3),
        [("b", 1)],
    )


def test_initial_and_small_incremental_runs_do_not_shuffle_texts(
    spark, ledger, cluster_like, monkeypatch
):
    scanned_texts = []
    original_scan = secret_scan._scan

    def scan_spy(texts_df, rules):
        assert "hashpartitioning" not in executed_plan(texts_df)
        scanned_texts.append(
            sorted(row.text for row in texts_df.collect() if any(row.due))
        )
        return original_scan(texts_df, rules)

    monkeypatch.setattr(secret_scan, "_scan", scan_spy)
    texts = [f"{HEX} no. {n}" for n in range(42)]
    batches = [[texts[0]] * 30 + texts[1:20], texts[18:40], texts]
    with settings(spark, {BROADCAST_ROWS.key: "5"}):
        for batch in batches:
            findings_df = find_secrets(
                documents(spark, enumerate(batch)), ledger, BASE_RULES
            )
            assert [row.spans for row in findings_df.collect()] == [
                [("hex", 0, len(HEX))]
            ] * len(batch)
    assert scanned_texts == [sorted(texts[:20]), texts[20:40], texts[40:]]


def test_rerun_recovers_from_failed_commit(spark, out_dir, monkeypatch):
    def fail_publish(*_):
        raise OSError("made-up failure")

    docs_df = documents(spark, [(1, "pin 1234")])
    rules = [Rule("pin", "[0-9]{4}")]
    with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up"):
        patched.setattr(filesystem, "publish_text", fail_publish)
        find_secrets(docs_df, Dataset(spark, out_dir), rules)
    assert find_secrets(docs_df, Dataset(spark, out_dir), rules).first().spans == [
        ("pin", 4, 8)
    ]


def test_redacts_all_secret_types_and_preserves_other_text(spark, ledger):
    # Fake credentials of each type, mapped to the expected redacted text.
    cases = {
        f"\U0001f9fe token={HEX} \ufeffé {ACCESS}{HEX}": "\U0001f9fe # \ufeffé #",
        f"{HEX}\n" * 5000: "#\n" * 5000,
        "a -----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY----- z": "a # z",
        f"ghp_{'X' * 36}, xoxb-0000000000-madeup": "#, #",
        "eyJtYWRlIjoidXAifQ.eyJtYWRlIjoidXAifQ.madeup!": "#!",
        "https://name:madeup@example.com:80/a@b": "https://#@example.com:80/a@b",
    }
    clean_df = documents(spark, edge_case_rows())
    docs_df = clean_df.union(documents(spark, [(None, text) for text in cases]))
    redacted_df = redact_secrets(docs_df, ledger, mark="#", length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = collect_row_counts(
        clean_df.select("doc_id", "text", "n_chars")
    ) + Counter((None, t, len(t)) for t in cases.values())
    assert (
        collect_row_counts(redacted_df.select("doc_id", "text", "n_chars")) == expected
    )


def test_secret_findings_match_reference_on_sample_data(spark, sample_dir):
    expected = []
    for row in tables.read(sample_dir, "documents"):
        spans = reference_secret_spans(row["text"])
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert sorted_rows(jobs.secret_findings(spark, sample_dir).drop("spans")) == sorted(
        expected
    )
    assert any(row[1] for row in expected)
