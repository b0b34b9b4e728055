"""Skew-tolerant joins and aggregations by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, xxhash64

from tallygraph.session import warn_if_skew_is_hidden

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(
    many: DataFrame,
    one: DataFrame,
    on: Keys,
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a table with at most one row per key.

    Adaptive query execution splits skewed join partitions across tasks, but only if both sides
    come directly from a shuffle and the next operator does not rely on the join's partitioning. A plain join
    loses this optimization when adjacent to a ``groupBy`` on the same key, leaving the hot key in one task.
    Also joining on a hash of the key gives the join its own partitioning, so it can always be split.
    Unlike salting, this needs no extra pass to find hot keys. Spark still broadcasts a small side as usual.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti', the join types whose left side can be split.
    Keys of different types match as in a plain join. The key columns appear once, first in the result.
    """
    warn_if_skew_is_hidden(many.sparkSession.sparkContext)
    keys = key_list(on)
    aliases = {key: f"_one_{key}" for key in keys}
    left, right = zip(
        *(_cast_to_common_type(many, one, key, aliases[key]) for key in keys),
        strict=True,
    )
    if nulls_match:
        # Struct equality compares fields null-safely.
        key_conditions = [struct(*left) == struct(*right)]
    else:
        key_conditions = [
            left_key == right_key
            for left_key, right_key in zip(left, right, strict=True)
        ]
    # Using the hash as a join condition rather than a column keeps it out of the shuffled rows.
    hash_condition = xxhash64(*left) == xxhash64(*right)
    joined = many.join(
        one.withColumnsRenamed(aliases), [hash_condition, *key_conditions], how
    )
    return joined.select(
        *keys,
        *(
            column
            for column in joined.columns
            if column not in (*keys, *aliases.values())
        ),
    )


def flag_known_keys(
    df: DataFrame, reference: DataFrame, on: Keys, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``reference``, which must have unique keys."""
    flagged = lookup(
        df, reference.select(*key_list(on), lit(True).alias(flag_column)), on, "left"
    )
    return flagged.withColumn(flag_column, col(flag_column).isNotNull())


def find_unmatched_keys(df: DataFrame, reference: DataFrame, on: Keys) -> DataFrame:
    """Return the distinct non-null keys of ``df`` missing from ``reference``, which must have unique keys.

    The result is usually small, so joining to it avoids the shuffle that joining to ``reference`` would need.
    """
    keys = key_list(on)
    return df.select(keys).dropna().distinct().join(reference, keys, "left_anti")


def filter_by_keys(table: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Filter ``table`` to the keys in ``batch``, so downstream work scales with the batch rather than the table."""
    return lookup(table, batch.select(key_list(on)).distinct(), on, "left_semi").select(
        table.columns
    )


def latest_per_key(df: DataFrame, keys: Keys, order: Column | str = "seq") -> DataFrame:
    """Return the row with the highest ``order`` per key, using partial aggregation before the shuffle."""
    return _pick_row_per_key(df, keys, order, max_by)


def earliest_per_key(
    df: DataFrame, keys: Keys, order: Column | str = "seq"
) -> DataFrame:
    """Return the row with the lowest ``order`` per key, using partial aggregation before the shuffle."""
    return _pick_row_per_key(df, keys, order, min_by)


def max_per_key(df: DataFrame, keys: Keys) -> DataFrame:
    """Return one row per key with the maximum non-null value of each non-key column."""
    keys = key_list(keys)
    max_columns = [
        F.max(column).alias(column) for column in df.columns if column not in keys
    ]
    return df.groupBy(keys).agg(*max_columns) if max_columns else df.distinct()


def overlay(table: DataFrame, updates: DataFrame, on: Keys) -> DataFrame:
    """Upsert ``updates`` into ``table``, replacing all rows with a matching key. ``updates`` must have unique keys."""
    unchanged = lookup(table, updates.select(key_list(on)), on, "left_anti")
    return unchanged.select(table.columns).unionByName(updates.select(table.columns))


def _cast_to_common_type(
    many: DataFrame, one: DataFrame, key: str, right_key: str
) -> tuple[Column, Column]:
    """Cast both sides of a join key to a common type, since equal values of different types hash differently."""
    types = many.schema[key].dataType, one.schema[key].dataType
    if types[0] == types[1]:
        return col(key), col(right_key)
    common_type = (
        many.select(coalesce(*(lit(None).cast(data_type) for data_type in types)))
        .schema[0]
        .dataType
    )
    return col(key).cast(common_type), col(right_key).cast(common_type)


def _pick_row_per_key(
    df: DataFrame, keys: Keys, order: Column | str, agg_func: Callable[..., Column]
) -> DataFrame:
    keys = key_list(keys)
    values = struct(*(column for column in df.columns if column not in keys))
    return (
        df.groupBy(keys)
        .agg(agg_func(values, order).alias("_row"))
        .select(*keys, "_row.*")
    )
