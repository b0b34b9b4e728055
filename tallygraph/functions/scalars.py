"""Validation rules for field values, and conversions between their source, document and stored types."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    when,
)

from tallygraph.schema import Field, Kind

# Strict yyyy-MM-dd format. Spark's date cast also accepts '2024', '2024-1-5' and trailing text.
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive expressions in a generator to prevent downstream recomputation.

    Spark inlines projected expressions into downstream filters and aggregates, but does not inline generator output.
    """
    return inline(array(struct(*named(columns))))


def apply_update(update_column: str, column: str) -> Column:
    """Return the update struct's ``value`` field, even if null. Fall back to ``column`` if the struct is null."""
    return when(col(update_column).isNull(), col(column)).otherwise(
        col(update_column)["value"]
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false."""
    return coalesce(condition, lit(False))


def conditional_array(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array from ``(condition, value)`` pairs. A value is only evaluated and included if its condition holds."""
    return concat(
        *(
            when(condition, array(value)).otherwise(array())
            for condition, value in cases
        )
    )


def array_size_or_zero(values: Column) -> Column:
    """Return the array size as a bigint, or 0 for a null array."""
    return coalesce(array_size(values), lit(0)).cast("bigint")


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats or invalid calendar dates."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def to_document_value(source: Column, field: Field) -> Column:
    """Cast a source value to its document type: IDs to decimal strings, dates to ISO strings, numbers to doubles."""
    return (source.cast("date") if field.kind is Kind.DATE else source).cast(
        field.kind.document_type
    )


def to_stored_value(value: Column, field: Field) -> Column:
    """Cast a valid document value to the type stored in the graph."""
    return value.try_cast(field.kind.stored_type)


def stored_value_violation(value: Column, field: Field) -> Column:
    """Return the rule violated by a value of the stored type ('missing' or 'not_finite'), or null if it is valid."""
    rule = when(value.isNull() & lit(field.required), "missing")
    return (
        rule.when(~is_finite(value), "not_finite") if field.kind is Kind.FLOAT else rule
    )


def document_value_violation(value: Column, field: Field) -> Column:
    """Apply ``stored_value_violation`` to a document value, and also report 'date' for an invalid date string."""
    rule = stored_value_violation(value, field)
    return (
        rule.when(value.isNotNull() & parse_iso_date(value).isNull(), "date")
        if field.kind is Kind.DATE
        else rule
    )


def to_json(value: Column) -> Column:
    """Serialize a value to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
