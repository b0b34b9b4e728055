"""Project nested DataFrames onto selected fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, when
from pyspark.sql.types import ArrayType, DataType, StructType


def select_paths(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Keep only the dotted ``paths``, such as ``items.create.node.price``, with their nesting.

    A path passes through lists. Null structs, lists and list elements stay null and in place.
    """
    return df.select(
        _project_struct_fields(None, df.schema, [path.split(".") for path in paths])
    )


def _project_struct_fields(
    struct: Column | None, data_type: StructType, paths: list[list[str]]
) -> list[Column]:
    fields = []
    for name in dict.fromkeys(path[0] for path in paths):
        if name not in data_type.names:
            raise ValueError(f"no field {name!r} among {data_type.names}")
        value = col(name) if struct is None else struct[name]
        subpaths = [path[1:] for path in paths if path[0] == name]
        fields.append(
            _prune_nested_value(value, data_type[name].dataType, subpaths).alias(name)
        )
    return fields


def _prune_nested_value(
    value: Column, data_type: DataType, paths: list[list[str]]
) -> Column:
    if [] in paths:
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element: _prune_nested_value(element, data_type.elementType, paths),
        )
    if isinstance(data_type, StructType):
        return when(
            value.isNotNull(),
            F.struct(*_project_struct_fields(value, data_type, paths)),
        )
    raise ValueError(
        f"a value of type {data_type.simpleString()} has no field {paths[0][0]!r}"
    )
