"""Read typed records from CSV files with a header line, and write tables in the same format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array_size, col, get, lit, size, struct, when

from tallygraph.functions import csv_fields
from tallygraph.functions.scalars import evaluate_once, null_as_false, conditional_array
from tallygraph.schema import CsvTable
from tallygraph.sources.csv_lines import read_lines
from tallygraph.workspace import materialize


class BadLineError(ValueError):
    """Raised when a record prevents its file from loading. Reports its first error, or ``reason`` if it has none."""

    def __init__(self, record: Row, reason: str | None = None) -> None:
        detail = (
            f"column {record.faults[0].column_name}: {record.faults[0].rule}"
            if record.faults
            else reason
        )
        super().__init__(f"{record.file_path}, line {record.line_no}, {detail}")


def parse_records(
    lines: DataFrame, table: CsvTable, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse the data lines of a table's file into typed values and a ``faults`` array of parse errors.

    Fields are matched by position, ignoring the header. Only ``columns`` (all by default) are cast and validated.
    A failed cast yields null and the error ``(column_name, raw_value, rule)``, with rule 'bad_text' or 'overflow'.
    A line with malformed quoting or the wrong number of fields gets the single error ``('*', line, 'layout')``.
    """
    records = lines.filter((col("file_name") == table.file_name) & (col("line_no") > 1))
    tokenized = records.select(
        "*", evaluate_once({"_fields": csv_fields.split_record(col("line_text"))})
    )
    is_well_formed = null_as_false(array_size("_fields") == len(table.columns))
    types = {name: table.columns[name] for name in columns or table.columns}
    positions = {name: position for position, name in enumerate(table.columns)}

    raw_values = {
        name: when(is_well_formed, csv_fields.unquote(get("_fields", positions[name])))
        for name in types
    }
    typed_values = {
        name: csv_fields.try_cast_text(col(f"_text_{name}"), data_type)
        for name, data_type in types.items()
    }
    checks = [
        (~is_well_formed, _build_error_struct("*", col("line_text"), lit("layout")))
    ]
    for name, data_type in types.items():
        raw_value = col(f"_text_{name}")
        cast_failed = raw_value.isNotNull() & col(name).isNull()
        checks.append(
            (
                cast_failed,
                _build_error_struct(
                    name, raw_value, csv_fields.cast_failure_rule(raw_value, data_type)
                ),
            )
        )
    return (
        tokenized.withColumns(
            {f"_text_{name}": raw_value for name, raw_value in raw_values.items()}
        )
        .select("*", evaluate_once(typed_values))
        .select(*lines.columns, *types, conditional_array(checks).alias("faults"))
    )


def read_csv(
    spark: SparkSession, path: str, table: CsvTable, pattern: str | None = None
) -> DataFrame:
    """Load all of a table's CSV records under ``path``, or raise ``BadLineError`` if any is invalid.

    Read the files whose name matches ``pattern``, which defaults to the table's file name.
    """
    lines = read_lines(spark, path, pattern or table.file_name).withColumn(
        "file_name", lit(table.file_name)
    )
    records = materialize(parse_records(lines, table))
    first_invalid = (
        records.filter(size("faults") > 0).orderBy("file_path", "line_no").first()
    )
    if first_invalid:
        raise BadLineError(first_invalid)
    return records.select(*table.columns)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``part-*.csv`` files with headers to a new directory, in a format that round-trips through ``read_csv``.

    Nulls become empty fields, empty strings are quoted, quotes are escaped by doubling, and whitespace is preserved.
    """
    rows.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _build_error_struct(column_name: str, raw_value: Column, rule: Column) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        raw_value.alias("raw_value"),
        rule.alias("rule"),
    )
