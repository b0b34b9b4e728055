"""Aggregate functions over nodes and their neighbours. All ignore nulls and support map-side partial aggregation."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    length,
    lit,
    struct,
    when,
    xxhash64,
)


@dataclass(frozen=True, eq=False)
class Aggregate:
    """An aggregate expression and its default value for empty input."""

    column: Column
    over_nothing: int | float | None = None

    @property
    def result(self) -> Column:
        """The aggregate expression with its empty-input default applied."""
        return self.or_default(self.column)

    def or_default(self, value: Column) -> Column:
        """Coalesce a computed aggregate ``value`` with the empty-input default, if there is one."""
        return (
            value
            if self.over_nothing is None
            else coalesce(value, lit(self.over_nothing))
        )


def count() -> Aggregate:
    """Return the row count."""
    return Aggregate(F.count("*"), 0)


def minimum(value: Column | str) -> Aggregate:
    """Return the minimum, or null for empty input."""
    return Aggregate(F.min(value))


def maximum(value: Column | str) -> Aggregate:
    """Return the maximum, or null for empty input."""
    return Aggregate(F.max(value))


def average(value: Column | str) -> Aggregate:
    """Return the mean, or null for empty input."""
    return Aggregate(avg(value))


def total(value: Column | str, decimals: int | None = None) -> Aggregate:
    """Return the sum, or 0 for empty input. Optional rounding masks order-dependent floating-point error."""
    return Aggregate(
        F.sum(value) if decimals is None else F.round(F.sum(value), decimals), 0.0
    )


def shortest(column: str) -> Aggregate:
    """Return the string with the fewest code points. Ties go to the first in code point order."""
    return Aggregate(F.min(_length_sort_key(column))["text"])


def longest(column: str) -> Aggregate:
    """Return the string with the most code points. Ties go to the last in code point order."""
    return Aggregate(F.max(_length_sort_key(column))["text"])


def digest(*values: Column) -> Column:
    """Return an order-independent 128-bit digest of a group's rows of non-null ``values``, including duplicates."""
    return struct(
        *(F.sum(xxhash64(lit(seed), *values).cast("decimal(28,0)")) for seed in (1, 2))
    )


def count_by_value(column: str, *values: str) -> dict[str, Column]:
    """Map each of ``values`` to a count of the rows where ``column`` equals it."""
    return {value: count_if(col(column) == value) for value in values}


def _length_sort_key(column: str) -> Column:
    return when(
        col(column).isNotNull(),
        struct(length(column).alias("length"), col(column).alias("text")),
    )
