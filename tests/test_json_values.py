"""Test JSON beyond the limits of Spark's parser and variant type. Inputs are synthetic, some deliberately malformed."""

import json

from pyspark.sql.functions import col, length

from tallygraph.functions import json_values as J
from tallygraph.plans import documents, untyped
from tests import tables
from tests.comparison import sorted_rows
from tests.support import create_dataframe

OVERSIZED_INTEGER = "1" + "0" * 37 + "1"


def parse_json_members(spark, json_strings):
    return J.with_json_object(
        create_dataframe(spark, "n int, text string", list(enumerate(json_strings))),
        "text",
        "members",
    )


def test_number_conversion_depends_on_literal_format(spark):
    cases = {
        OVERSIZED_INTEGER: (OVERSIZED_INTEGER, 1e38),
        f"-{OVERSIZED_INTEGER}": (f"-{OVERSIZED_INTEGER}", -1e38),
        "9" * 2000: ("9" * 2000, None),
        "9223372036854775807": ("9223372036854775807", 2.0**63),
        "12345678901234567890.0": (None, 12345678901234567890.0),
        "12345678901234567890e0": (None, 12345678901234567890.0),
        "0." + "5" * 2000: (None, 5 / 9),
        "5.0": (None, 5.0),
    }
    value = col("members")["id"]
    parsed_df = parse_json_members(
        spark,
        [
            f'{{"note": "\\" {OVERSIZED_INTEGER},", "id": {literal} , "more": [{OVERSIZED_INTEGER}]}}'
            for literal in cases
        ],
    )
    note = J.as_text(col("members")["note"])
    actual_df = parsed_df.select(
        "n",
        J.as_id(value),
        J.as_number(value),
        J.json_type(value),
        J.as_text(value),
        note,
    )
    expected = [
        (n, *converted, "number", None, f'" {OVERSIZED_INTEGER},')
        for n, converted in enumerate(cases.values())
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_oversized_numbers_and_keys_round_trip_and_malformed_json_is_rejected(spark):
    long_key = "n" * 60_000
    valid = [
        f'{{"v": [{OVERSIZED_INTEGER}, "{OVERSIZED_INTEGER}"]}}',
        f'{{"v": 0, "v": {{"{long_key}": [{OVERSIZED_INTEGER}, -1, 2.5, true, null, "é", {{}}]}}}}',
    ]
    malformed = [
        f"{{{OVERSIZED_INTEGER}: 1}}",
        f'{{"v": 0{OVERSIZED_INTEGER}}}',
        f'{{"v": {OVERSIZED_INTEGER}.}}',
        f'{{"{long_key}": NaN}}',
        f'{{"{long_key}": 1}} x',
    ]
    actual = dict(
        parse_json_members(spark, valid + malformed)
        .select("n", J.json_text(col("members")["v"]))
        .collect()
    )
    assert [json.loads(actual[n]) for n in range(len(valid))] == [
        json.loads(text)["v"] for text in valid
    ]
    assert parse_json_members(spark, malformed).filter("members IS NOT NULL").isEmpty()


def test_oversized_string_is_parsed_without_data_loss(spark, tmp_path):
    document = f'{{"id": {OVERSIZED_INTEGER}, "pos": "{"x" * 21_000_000}"}}'
    data_dir = tables.write(
        tmp_path,
        invoice_requests=[(1, tables.BASE_TIMESTAMP, f'{{"input": {document}}}')],
        raw_nodes=[
            (1, ["Invoice"], document),
            (2, ["Invoice"], f'{{"id": {OVERSIZED_INTEGER}}}'),
            (3, ["Invoice"], '{"id": 1e38}'),
        ],
    )
    assert sorted_rows(
        documents.unwrap_input(spark, data_dir).select("id", length("pos"))
    ) == [(OVERSIZED_INTEGER, 21_000_000)]
    assert documents.check_document_shape(spark, data_dir).isEmpty()
    assert sorted_rows(untyped.assert_unique_constraint(spark, data_dir)) == [
        (n, "integer", OVERSIZED_INTEGER, 2) for n in (1, 2)
    ]
