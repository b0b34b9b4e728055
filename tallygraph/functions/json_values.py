"""Strict parsing of untyped JSON using Spark's variant type.

``from_json`` drops unknown fields and coerces numbers to strings, hiding the errors that schema validation
needs to detect. Each ``as_*`` function here returns null on a type mismatch.

A variant stores at most 38 digits of a number and loses its original notation. To preserve both, *wide* numbers
are rewritten as strings with a marker prefix before parsing. The functions here still treat them as numbers.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    shiftright,
    size,
    substr,
    substring,
    to_json,
    when,
    xxhash64,
)

from tallygraph.functions.csv_fields import try_cast_text
from tallygraph.functions.large_json import exceeds_parser_limits, with_parsed_json
from tallygraph.functions.scalars import evaluate_once, is_finite, parse_iso_date
from tallygraph.schema import Field, Kind
from tallygraph.session import ALLOW_DUPLICATE_KEYS_CONF

# Generated per run and never persisted, so an input string cannot spoof a number.
_WIDE_NUMBER_MARKER = f"number-{uuid.uuid4().hex}:"

_WIDE_NUMBER_PREFIX = "(?:-?[0-9]{19}|[-0-9][-+.0-9eE]{38})"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_WIDE_NUMBER = rf'\G((?:[^-"0-9]++|{_STRING}|(?!{_WIDE_NUMBER_PREFIX})[-+.0-9eE]++)*+)({_NUMBER})(?=\s*+[,\]}}])'


def with_json_object(df: DataFrame, text_column: str, output_column: str) -> DataFrame:
    """Parse ``text_column`` into a map column, which is null unless the text is a valid JSON object.

    Duplicate keys resolve to the last value. As a side effect, this enables the session config that allows them.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    # Spark stops parsing after the first value. To reject trailing content, wrap the text in an array with
    # its own hash as a sentinel, which is the second element only if nothing else follows the value.
    sentinel = shiftright(xxhash64(text_column), 8)
    wrapped = concat(
        lit("["), col(text_column), lit(","), sentinel.cast("string"), lit("]")
    )
    marked = regexp_replace(wrapped, _NEXT_WIDE_NUMBER, f'$1"{_WIDE_NUMBER_MARKER}$2"')
    text = when(col(text_column).rlike("[0-9][-+.0-9eE]{18}"), marked).otherwise(
        wrapped
    )
    sentinel_matches = get("_sealed", 1).try_cast("bigint") == sentinel
    return (
        with_parsed_json(
            df, text, "_parsed", too_large=exceeds_parser_limits(col(text_column))
        )
        .select("*", evaluate_once({"_sealed": as_array(col("_parsed"))}))
        .select(
            "*",
            evaluate_once(
                {output_column: when(sentinel_matches, as_object(get("_sealed", 0)))}
            ),
        )
        .drop("_parsed", "_sealed")
    )


def is_absent(value: Column) -> Column:
    """Check whether a value is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def has_extra_members(members: Column, allowed_keys: Sequence[str]) -> Column:
    """Check for keys outside ``allowed_keys``. Comparing counts is much cheaper than listing the keys."""
    return size(members) > sum(
        members[key].isNotNull().cast("int") for key in allowed_keys
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'null', 'array', 'boolean', 'number', 'object' or 'string'."""
    type_map = expr(
        "map('VOID', 'null', 'ARRA', 'array', 'BOOL', 'boolean', 'OBJE', 'object', 'STRI', 'string')"
    )
    type_name = when(_wide_number_text(value).isNull(), type_map[_type_tag(value)])
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of variants."""
    return value.try_cast("map<string, variant>")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def as_list(value: Column) -> Column:
    """Return a JSON array's elements, or wrap a single object in a one-element array."""
    return coalesce(as_array(value), when(as_object(value).isNotNull(), array(value)))


def as_text(value: Column) -> Column:
    """Return the value of a JSON string."""
    text = value.cast("string")
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(_WIDE_NUMBER_MARKER),
        text,
    )


def as_number(value: Column) -> Column:
    """Cast a JSON number to a finite double."""
    number = value.try_cast("double")
    wide_number = _wide_number_text(value).try_cast("double")
    is_number = _type_tag(value).isin("BIGI", "DECI", "DOUB")
    return when(is_number, when(is_finite(number), number)).when(
        is_finite(wide_number), wide_number
    )


def as_integer_text(value: Column) -> Column:
    """Return an integer literal of any length as a string. A fraction (even 5.0) or an exponent yields null."""
    wide_text = _wide_number_text(value)
    return when(schema_of_variant(value) == "BIGINT", value.cast("string")).when(
        ~wide_text.rlike("[.eE]"), wide_text
    )


def as_id(value: Column) -> Column:
    """Return a JSON string or integer literal as a string ID."""
    return coalesce(as_text(value), as_integer_text(value))


def json_text(value: Column) -> Column:
    """Serialize a value to JSON, restoring wide numbers to their original literals."""
    return regexp_replace(to_json(value), f'"{_WIDE_NUMBER_MARKER}([^"]*)"', "$1")


def as_day(value: Column) -> Column:
    """Parse a JSON string as a date in strict yyyy-MM-dd format."""
    return parse_iso_date(as_text(value))


def as_field(value: Column, field: Field) -> Column:
    """Convert a JSON value to the stored type of ``field``."""
    return {
        Kind.ID: as_id,
        Kind.STRING: as_text,
        Kind.FLOAT: as_number,
        Kind.DATE: as_day,
    }[field.kind](value)


def field_violation(value: Column, converted: Column, field: Field) -> Column:
    """Return the violated rule ('missing', 'kind' or 'date') or null, given a value and its ``as_field`` result."""
    mismatch_rule = (
        when(as_text(value).isNotNull(), "date").otherwise("kind")
        if field.kind is Kind.DATE
        else "kind"
    )
    rule = when(is_absent(value), "missing" if field.required else None).otherwise(
        mismatch_rule
    )
    return when(converted.isNull(), rule)


def value_hash(value: Column, type_name: Column) -> Column:
    """Return a type-aware 64-bit hash of a scalar: 2 hashes the same as 2.0 but differently from '2'."""
    # Decimal casts distinguish numbers beyond double precision; the raw digits cover those that overflow a decimal.
    wide_text = _wide_number_text(value)
    numeric_types = ("double", "decimal(38,0)", "decimal(38,19)")
    casts = [
        coalesce(value.try_cast(data_type), try_cast_text(wide_text, data_type))
        for data_type in numeric_types
    ]
    number_hash = xxhash64(
        *casts, when(casts[1].isNull(), regexp_replace(wide_text, r"\.0*\z", ""))
    )
    return when(type_name == "number", number_hash).otherwise(
        xxhash64(type_name, value.cast("string"))
    )


def _wide_number_text(value: Column) -> Column:
    """Return the original literal of a wide number, or null for any other value."""
    text = value.cast("string")
    return when(
        text.startswith(_WIDE_NUMBER_MARKER),
        substr(text, lit(len(_WIDE_NUMBER_MARKER) + 1)),
    )


def _type_tag(value: Column) -> Column:
    """Return the first four letters of the Spark type name, omitting parameters such as precision or element type."""
    return substring(schema_of_variant(value), 1, 4)
