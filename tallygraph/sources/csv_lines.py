"""Read CSV files as numbered records, processing even a single large file in parallel splits.

Spark's CSV reader assigns each file to a single task in multiline mode. This reader always splits files
on line feeds, then reassembles only the few lines that belong to multiline records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)

from tallygraph.functions.csv_fields import ends_inside_quotes, is_complete_record
from tallygraph.operators.keyed import lookup
from tallygraph.operators.windows import apply_window_functions
from tallygraph.workspace import materialize, measure

_LINE_KEY = ["file_path", "line_no"]
_COLUMNS = ["file_path", "file_name", "line_no", "line_text"]


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read matching files under ``path`` into ``file_path``, ``file_name``, ``line_no`` and ``line_text`` columns.

    A record ends at an unquoted LF or CRLF, and ``line_no`` is the 1-based number of its first line.
    Any number of line breaks inside quotes is preserved exactly. A line with a stray quote, or a quote that is
    never properly closed, becomes its own record and does not affect adjacent lines.
    """
    raw_lines = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern
    ).select(
        "_metadata.file_path",
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
        _has_odd_quotes(col("value")).alias("odd_quotes"),
        _strip_trailing_cr(col("value")).contains("\r").alias("inner_return"),
    )
    materialized = measure(raw_lines, odd_lines=count_if("odd_quotes"))
    lines = _add_line_numbers(materialized.rows)
    records = (
        _join_quoted_lines(lines)
        if materialized.metrics["odd_lines"]
        else lines.select(_COLUMNS)
    )
    return records.withColumn("line_text", _strip_trailing_cr(col("line_text")))


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _has_odd_quotes(line: Column) -> Column:
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``: the position within the split, offset by the line counts of the file's preceding splits."""
    split_stats = lines.groupBy("file_path", "split").agg(
        count("*").alias("lines"),
        F.max("place").alias("last_place"),
        bool_or("inner_return").alias("returns"),
    )
    file_window = Window.partitionBy("file_path")
    # Reject files with CR-only line endings, which would otherwise be read as a header with no records.
    is_cr_only = col("returns") & (F.sum("lines").over(file_window) == 1)
    error = raise_error(concat("file_path", lit(" must end its lines with LF or CRLF")))
    offset = when(is_cr_only, error).otherwise(
        F.sum("lines").over(file_window.orderBy("split")) - col("last_place")
    )
    offsets = materialize(
        split_stats.select("file_path", "split", offset.alias("shift"))
    )
    return lookup(lines, offsets, ["file_path", "split"]).withColumn(
        "line_no", col("place") + col("shift")
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``line_no`` and ``last_line`` of each multiline record.

    A line may be able to open, continue or close a multiline record. A record spans from an opening line to the
    next line that cannot continue it, provided that line closes it. An ambiguous line that could both open and close,
    such as a lone quote, takes the opposite role to the preceding boundary, so consecutive ones are resolved by parity.
    """
    text = col("line_text")
    row_number = col("turn")
    quoted = concat(lit('"'), _strip_trailing_cr(text))
    bounds = lines.filter(
        (col("line_no") > 1) & text.contains('"') & ~ends_inside_quotes(quoted)
    )
    bounds = bounds.select(
        *_LINE_KEY,
        ends_inside_quotes(text).alias("opens"),
        is_complete_record(quoted).alias("closes")
    )
    is_ambiguous = col("opens") & col("closes")
    bounds = measure(bounds, undecided=count_if(is_ambiguous))

    next_bound = {"next": struct("line_no", "closes")}
    ordered = apply_window_functions(
        bounds.rows,
        "file_path",
        ["line_no"],
        after=next_bound,
        running={"turn": lit(1)},
    )
    if bounds.metrics["undecided"]:
        opening_row = {
            "opening_turn": when(
                ~is_ambiguous, row_number + (~col("opens")).cast("int")
            )
        }
        ordered = apply_window_functions(
            materialize(ordered), "file_path", ["line_no"], before=opening_row
        )
        ordered = ordered.filter(
            ~is_ambiguous | ((row_number - coalesce("opening_turn", lit(1))) % 2 == 0)
        )
    return ordered.filter(col("opens") & col("next.closes")).select(
        *_LINE_KEY, col("next.line_no").alias("last_line")
    )


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    line_no = col("line_no")
    last_line = col("last_line")
    spans = _find_multiline_spans(lines)
    span_line_no = explode(sequence(line_no, last_line))
    span_lines = materialize(
        spans.select(
            "file_path", line_no.alias("first_line"), span_line_no.alias("line_no")
        )
    )
    text = array_join(
        sort_array(collect_list(struct("line_no", "line_text")))["line_text"], "\n"
    )
    merged = (
        lines.join(span_lines, _LINE_KEY)
        .groupBy("file_path", "file_name", "first_line")
        .agg(text)
        .toDF(*_COLUMNS)
    )
    return lines.join(span_lines, _LINE_KEY, "left_anti").select(_COLUMNS).union(merged)
