"""Test that row numbering, pagination and per-key window functions match a single window, regardless of partitioning."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, floor, last

from tallygraph.operators.ordering import (
    ascending,
    descending,
    add_row_numbers,
    get_page,
    get_page_with_info,
)
from tallygraph.operators.windows import apply_window_functions, legs
from tests.comparison import sorted_rows
from tests.support import create_dataframe, settings

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def rows(spark):
    rng = Random(3)
    keys = rng.choices([None, "a", "hot", "x", "y", "z"], [5, 1, 12, 1, 1, 1], k=300)
    values = [rng.randrange(9) if rng.random() < 0.04 else None for _ in keys]
    return create_dataframe(
        spark,
        "key string, seq bigint, value int",
        list(zip(keys, range(300), values, strict=True)),
    )


def test_window_functions_span_partition_boundaries(spark, rows):
    window = Window.partitionBy("key").orderBy("seq")
    value = col("value")
    expected_df = rows.withColumns(
        {
            "earlier": last(value, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "later": first(value, True).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
            "sum": F.sum("seq").over(window),
        }
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        actual_df = apply_window_functions(
            rows,
            "key",
            ["seq"],
            {"earlier": value},
            {"later": value},
            {"sum": col("seq")},
        )
    assert sorted_rows(actual_df) == sorted_rows(expected_df)


def test_batches_are_ordered_and_bounded_per_key(rows):
    rows = rows.dropna(subset="key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("seq"))
    expected_df = rows.withColumn("leg", floor((row_number - 1) / 60))
    batches = [sorted_rows(batch_df) for batch_df in legs(rows, "key", ["seq"], 60)]
    assert batches == [
        sorted_rows(expected_df.filter(col("leg") == index).drop("leg"))
        for index in range(len(batches))
    ]
    assert sum(map(len, batches)) == rows.count() > len(batches[0])


def test_row_numbers_follow_sort_order_with_nulls_highest(rows):
    numbered = (
        add_row_numbers(rows, [ascending("key"), descending("value"), "seq"])
        .orderBy("row_no")
        .collect()
    )
    expected = sorted(
        numbered,
        key=lambda r: (
            r.key is None,
            r.key,
            r.value is not None,
            -(r.value or 0),
            r.seq,
        ),
    )
    assert [row.row_no for row in expected] == list(range(1, 301))


def test_deep_pagination_matches_top_k_pagination(rows):
    order = [descending("key"), "seq"]
    assert sorted_rows(get_page(rows, order, 20, 100, top_k_rows=10)) == sorted_rows(
        get_page(rows, order, 20, 100)
    )


@pytest.mark.parametrize(
    ("offset", "expected"),
    [
        (0, [(300, False, True, 50)]),
        (250, [(300, True, False, 50)]),
        (290, [(300, True, False, 10)]),
        (300, []),
    ],
)
def test_pagination_metadata(rows, offset, expected):
    page_info_df = (
        get_page_with_info(rows, ["seq"], 50, offset)
        .groupBy("total_count", "has_previous", "has_next")
        .count()
    )
    assert sorted_rows(page_info_df) == expected
