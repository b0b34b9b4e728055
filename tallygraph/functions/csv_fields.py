"""Strict parsing of CSV records and field values.

Spark's CSV reader repairs stray quotes, pads short records and cannot report which field was malformed.
These expressions parse records instead, to match the stricter behaviour of a database load.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

from tallygraph.functions.scalars import is_finite, parse_iso_date

# A field is either quoted, with inner quotes escaped by doubling, or contains no quotes or commas.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Magnitudes outside this range round to zero or overflow in every decimal type.
_DECIMAL_SMALLEST, _DECIMAL_LARGEST = 1e-39, 1e39


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is unclosed or misplaced."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        is_complete_record(line), quoted_fields
    )


def is_complete_record(text: Column) -> Column:
    """Check whether ``text`` is a well-formed record with no unclosed or misplaced quotes."""
    return text.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text`` is a valid record prefix that ends inside a quoted field."""
    return text.rlike(rf'\A(?:{_FIELD},)*+"(?:[^"]++|"")*+\z')


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner ones. An unquoted empty field becomes null."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).when(
        field != "", field
    )


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast ``text`` to string, date, bigint, double or decimal, returning null on failure.

    Spaces around dates and numbers are ignored. Decimals round half away from zero.
    """
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_iso_date(trim(text))
    number = text.try_cast("double")
    if data_type == "bigint":
        value = text.try_cast(data_type)
    elif data_type == "double":
        value = when(is_finite(number), number)
    elif data_type.startswith("decimal"):
        # Check the magnitude first: casting 1e-999999999 directly to decimal would process a billion digits.
        bounded_text = when(F.abs(number) < _DECIMAL_SMALLEST, "0").when(
            F.abs(number) < _DECIMAL_LARGEST, text
        )
        value = bounded_text.try_cast(data_type)
    else:
        raise ValueError(f"CSV columns of type {data_type} are not supported")
    return when(_is_numeric(text, data_type), value)


def cast_failure_rule(text: Column, data_type: str) -> Column:
    """Classify a ``try_cast_text`` failure: 'overflow' for a number too large for the type, otherwise 'bad_text'."""
    if data_type in ("string", "date"):
        return lit("bad_text")
    return when(_is_numeric(text, data_type), "overflow").otherwise("bad_text")


def _is_numeric(text: Column, data_type: str) -> Column:
    return text.rlike(_INTEGER if data_type == "bigint" else _NUMBER)
