"""Column expressions for node label arrays. Order, duplicates and null labels are not significant."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    concat,
    lit,
    size,
    sort_array,
)


def has_all_labels(labels: Column, wanted: Sequence[str]) -> Column:
    """Check whether a node has every label in ``wanted``, as required to appear in a typed read."""
    return size(array_except(lit(list(wanted)), labels)) == 0


def has_any_label(labels: Column, wanted: Sequence[str]) -> Column:
    """Check whether a node has at least one label in ``wanted``."""
    return size(array_intersect(lit(list(wanted)), labels)) > 0


def add_labels(labels: Column, new_labels: Sequence[str]) -> Column:
    """Append any ``new_labels`` that are not already in ``labels``."""
    return concat(labels, array_except(lit(list(new_labels)), labels))


def label_set_name(labels: Column) -> Column:
    """Return the distinct labels, sorted by code point and joined with ':'."""
    return array_join(sort_array(array_distinct(labels)), ":")
