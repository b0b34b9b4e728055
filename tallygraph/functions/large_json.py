"""Fallback parser for the rare JSON documents whose strings or keys exceed Spark's parser limits."""

import json
import struct
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, try_parse_json
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType

from tallygraph.functions.scalars import null_as_false

# Maximum key and string lengths accepted by Spark's parser.
_LONGEST_NAME = 50_000
_LONGEST_STRING = 20_000_000

# Variant encoding header bytes for each value type and for the metadata, using 4-byte sizes throughout.
_CONSTANTS = {None: b"\x00", True: b"\x04", False: b"\x08"}
_INTEGER = b"\x18"
_DOUBLE = b"\x1c"
_STRING = b"\x40"
_ARRAY = b"\x1f"
_OBJECT = b"\x7e"
_METADATA = b"\xc1"


def exceeds_parser_limits(text: Column) -> Column:
    """Check whether Spark fails to parse ``text`` and a length limit could be the cause."""
    num_bytes = octet_length(text)
    has_long_string = text.rlike(rf'"(?<!\\")(?:[^"\\]|\\.){{{_LONGEST_NAME}}}+')
    may_exceed_limit = (num_bytes > _LONGEST_STRING) | (
        (num_bytes > _LONGEST_NAME) & has_long_string
    )
    return null_as_false(may_exceed_limit & try_parse_json(text).isNull())


def with_parsed_json(
    df: DataFrame, text: Column, name: str, too_large: Column
) -> DataFrame:
    """Parse ``text`` into the variant column ``name``, which is null for invalid JSON. Integers must fit in 64 bits.

    Rows matching ``too_large`` are shuffled separately for the fallback parser, which only runs if there are any.
    A variant over Spark's 128 MiB limit fails the job rather than being treated as malformed JSON.
    """

    def parse_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse(raw_json) for raw_json in texts.to_pylist()],
            to_arrow_type(VariantType()),
        )

    fallback_df = (
        df.where(too_large)
        .hint("rebalance")
        .withColumn(name, arrow_udf(parse_texts, VariantType())(text))
    )
    return (
        df.where(~too_large).withColumn(name, try_parse_json(text)).union(fallback_df)
    )


def _parse(text: str) -> dict[str, bytes] | None:
    key_ids: dict[str, int] = {}
    try:
        # Using ``int`` as parse_constant rejects NaN and Infinity, which are not valid JSON.
        value = _encode(json.loads(text, parse_constant=int), key_ids)
    except (ValueError, RecursionError):
        return None
    return {
        "value": value,
        "metadata": _METADATA
        + _encode_with_offsets([key.encode(errors="replace") for key in key_ids]),
    }


def _encode(value: object, key_ids: dict[str, int]) -> bytes:
    match value:
        case None | bool():
            return _CONSTANTS[value]
        case int():
            return _INTEGER + struct.pack("<q", value)
        case float():
            return _DOUBLE + struct.pack("<d", value)
        case str():
            encoded = value.encode(errors="replace")
            return _STRING + struct.pack("<I", len(encoded)) + encoded
        case list():
            return _ARRAY + _encode_with_offsets(
                [_encode(element, key_ids) for element in value]
            )
    keys = sorted(value)
    field_ids = [key_ids.setdefault(key, len(key_ids)) for key in keys]
    return _OBJECT + _encode_with_offsets(
        [_encode(value[key], key_ids) for key in keys], *field_ids
    )


def _encode_with_offsets(elements: list[bytes], *field_ids: int) -> bytes:
    """Serialize the element count, optional field IDs, offsets and element bytes, in that order."""
    header = [len(elements), *field_ids, *accumulate(map(len, elements), initial=0)]
    return struct.pack(f"<{len(header)}I", *header) + b"".join(elements)
