"""Detect duplicates that unique key constraints and exact matching miss."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    length,
    lower,
    regexp_replace,
    struct,
)

from tallygraph.functions.scalars import any_of
from tallygraph.operators.keyed import lookup
from tallygraph.operators.windows import apply_window_functions
from tallygraph.workspace import materialize


def loose_text(text: Column) -> Column:
    """Normalize text so that comparisons ignore case, whitespace and the Unicode encoding of accents."""

    @arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    return normalize_nfd(lower(regexp_replace(text, r"[ \t\r\n]", "")))


def loose_id(text: Column) -> Column:
    """Apply ``loose_text`` and strip leading zeros, which are lost when an ID is cast to a number."""
    return regexp_replace(loose_text(text), r"\A0+([0-9])", "$1")


def find_spelling_variants(
    df: DataFrame, column: str, normalize: Callable[[Column], Column] = loose_text
) -> DataFrame:
    """Return each spelling variant in ``column`` with its canonical value (``usual``) and its own row ``count``.

    Among values with the same normalized form, the canonical one is the most frequent, then shortest, then lowest.
    Rows are aggregated first, so all later steps operate on distinct values.
    """
    counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    spellings = materialize(counts.withColumn("_loose", normalize(col(column))))
    canonical = F.min(struct(-col("count"), length(column), col(column).alias("text")))[
        "text"
    ]
    groups = spellings.groupBy("_loose").agg(
        canonical.alias("usual"), count("*").alias("_spellings")
    )
    joined = lookup(spellings, groups.filter(col("_spellings") > 1), "_loose")
    return joined.filter(col(column) != col("usual")).select(column, "usual", "count")


def find_consecutive_duplicates(
    df: DataFrame, group: str, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return rows whose ``value_columns`` are all non-null and match the previous row in their group by ``key``.

    The previous row's key is returned as ``repeats``.
    """
    current_row = struct(col(key).alias("key"), struct(*value_columns).alias("values"))
    lagged = apply_window_functions(
        df.filter(col(group).isNotNull()),
        group,
        [key],
        before={"_previous": current_row},
    )
    duplicates = lagged.filter(col("_previous.values") == struct(*value_columns))
    all_non_null = ~any_of(col(column).isNull() for column in value_columns)
    return duplicates.filter(all_non_null).select(
        *df.columns, col("_previous.key").alias("repeats")
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return rows whose ``keys`` match an earlier row in ``order``, using null-safe equality.

    The earliest matching row is returned as the struct ``first``. Partial aggregation runs before the shuffle.
    """
    row_struct = struct(*order, *df.drop(*order, *keys).columns)
    groups = df.groupBy(*keys).agg(
        F.min(row_struct).alias("first"), count("*").alias("copies")
    )
    duplicates = lookup(df, groups.filter(col("copies") > 1), keys, nulls_match=True)
    return duplicates.filter(row_struct > col("first"))
