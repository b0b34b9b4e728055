"""Load and validate branch CSV exports, stored as one row per line in the ``csv_lines`` table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count_if, inline, size, when

from tallygraph.models import INVOICES_CSV, ITEMS_CSV
from tallygraph.operators import constraints
from tallygraph.operators.keyed import lookup
from tallygraph.operators.lookalikes import find_duplicate_rows
from tallygraph.operators.traversal import get_triplets
from tallygraph.plans.common import resolve_output_folder
from tallygraph.plans.loads import load_source
from tallygraph.schema import CsvTable
from tallygraph.sources.csv_files import BadLineError, parse_records
from tallygraph.sources.csv_lines import read_lines
from tallygraph.sources.dataset import Dataset
from tallygraph.sources.tables import read_for_parsing, read_table
from tallygraph.workspace import materialize, materialize_all, run_concurrently

QUARANTINED_LINES = "quarantined_lines"

_TABLES = (INVOICES_CSV, ITEMS_CSV)
_FILE_KEY = ["export_id", "file_name"]
_LINE_KEY = ["export_id", "file_name", "line_no"]
_POSITION_COLUMNS = ["export_id", "line_no"]


def read_export(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the invoice and item CSV files under ``folder``, raising ``BadLineError`` on a constraint violation."""
    order_columns = ["file_path", "line_no"]
    invoices, items = _validate_records(
        read_lines(spark, folder, "*.csv"), order_columns, scope=[]
    )
    for records in (invoices, items):
        if (
            first_invalid := records.filter(col("reason").isNotNull())
            .orderBy(order_columns)
            .first()
        ):
            raise BadLineError(first_invalid, first_invalid.reason)
    return invoices.select(*INVOICES_CSV.columns), items.select(*ITEMS_CSV.columns)


def csv_load_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load invoice files into a typed table and quarantine invalid lines. Empty strings stay distinct from null."""
    return _load_file(spark, data_dir, out_dir, INVOICES_CSV)


def csv_load_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load item files into a typed table by column position, ignoring headers, and quarantine invalid lines."""
    return _load_file(spark, data_dir, out_dir, ITEMS_CSV)


def seed_source_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each export's two tables with database semantics: an invalid line fails its file and aborts the export."""
    validated = _validate_records(
        read_for_parsing(spark, data_dir, "csv_lines"),
        _POSITION_COLUMNS,
        scope=["export_id"],
    )
    file_summary = materialize(
        _summarize_file_loads(read_table(spark, data_dir, "csv_lines"), *validated)
    )
    loaded_files = file_summary.filter(col("status") == "loaded")
    tables = {
        table.name: lookup(records, loaded_files, _FILE_KEY, "left_semi").select(
            "export_id", *table.columns
        )
        for table, records in zip(_TABLES, validated, strict=True)
    }
    Dataset(spark, f"{resolve_output_folder(spark, out_dir)}/source").save(tables)
    return file_summary


def csv_to_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all exports into one graph, quarantining data that violates the source constraints or graph schema."""
    folder = resolve_output_folder(spark, out_dir)
    is_valid = col("reason").isNull()
    invoices, items = _validate_records(
        read_for_parsing(spark, data_dir, "csv_lines"), _POSITION_COLUMNS, scope=[]
    )
    error_columns = [*_LINE_KEY, "line_text", "reason", "faults"]
    source = Dataset(spark, f"{folder}/source")
    source.save(
        {
            INVOICES_CSV.name: invoices.filter(is_valid).select(*INVOICES_CSV.columns),
            ITEMS_CSV.name: items.filter(is_valid).select(*ITEMS_CSV.columns),
            QUARANTINED_LINES: invoices.filter(~is_valid)
            .select(error_columns)
            .union(items.filter(~is_valid).select(error_columns)),
        }
    )
    load_result = load_source(
        source.read(INVOICES_CSV.name),
        source.read(ITEMS_CSV.name),
        folder,
        "quarantine",
    )
    return get_triplets(load_result.added.to_children).select(
        "item_id", "invoice_id", "issued", "pos", "price", "quantity"
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines and exported values that cannot be cast to their column's type."""
    lines = read_for_parsing(spark, data_dir, "csv_lines")
    parse_errors = (
        parse_records(lines, table).select(*_LINE_KEY, inline("faults"))
        for table in _TABLES
    )
    return reduce(DataFrame.union, parse_errors)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with a null or duplicate primary key, checking each table across all exports."""
    keys = (
        _read_parseable_column(spark, data_dir, table, table.primary_key)
        for table in _TABLES
    )
    violations = constraints.primary_key_violations(
        materialize(reduce(DataFrame.union, keys)), "id", ["file_name"]
    )
    return violations.select(*_LINE_KEY, "id", "rule", "copies")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item lines that reference an invoice missing from all exports."""
    items = _read_parseable_column(spark, data_dir, ITEMS_CSV, "invoice_id")
    invoices = _read_parseable_column(spark, data_dir, INVOICES_CSV, "id")
    return constraints.foreign_key_violations(
        items, "invoice_id", invoices, "id"
    ).select(*_POSITION_COLUMNS, "invoice_id")


def conflicting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that repeat a key with different values, which keep-first deduplication would discard."""
    lines = read_for_parsing(spark, data_dir, "csv_lines")
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [partial(_find_conflicting_records, lines, table) for table in _TABLES],
        ),
    )


def assign_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to exported items with a null id, starting after the current maximum."""
    items = materialize(
        _read_parseable_column(spark, data_dir, ITEMS_CSV, "id").select(
            *_POSITION_COLUMNS, "id"
        )
    )
    return constraints.assign_serial_keys(
        items.filter(col("id").isNull()).select(_POSITION_COLUMNS),
        items,
        "id",
        _POSITION_COLUMNS,
    )


def _load_file(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: CsvTable
) -> DataFrame:
    records = parse_records(read_for_parsing(spark, data_dir, "csv_lines"), table)
    is_valid = size("faults") == 0
    records = materialize(
        records.withColumn("line_text", when(~is_valid, col("line_text")))
    )
    target = Dataset(spark, f"{resolve_output_folder(spark, out_dir)}/records")
    target.save(
        {
            table.name: records.filter(is_valid).select(
                *_POSITION_COLUMNS, *table.columns
            ),
            f"quarantined_{table.name}": records.filter(~is_valid).select(
                *_LINE_KEY, "line_text", "faults"
            ),
        }
    )
    return target.read(table.name)


def _read_parseable_column(
    spark: SparkSession, data_dir: str, table: CsvTable, column: str
) -> DataFrame:
    """Read one column, keeping records where it is null or parses as its type. Other fields are not validated."""
    records = parse_records(read_table(spark, data_dir, "csv_lines"), table, [column])
    return records.filter(size("faults") == 0).select(*_LINE_KEY, column)


def _find_conflicting_records(lines: DataFrame, table: CsvTable) -> DataFrame:
    """Find well-formed records that conflict with their key's first record, with its position and differing columns."""
    key = table.primary_key
    first_record = col("first")
    records = parse_records(lines, table).filter(
        (size("faults") == 0) & col(key).isNotNull()
    )
    duplicates = find_duplicate_rows(
        materialize(records.select(*_LINE_KEY, *table.columns)),
        ["file_name", key],
        _POSITION_COLUMNS,
    )
    differing_columns = (
        when(~col(column).eqNullSafe(first_record[column]), column)
        for column in table.columns
        if column != key
    )
    first_position = (
        first_record[column].alias(f"first_{column}") for column in _POSITION_COLUMNS
    )
    diffs = duplicates.select(
        *_LINE_KEY,
        key,
        *first_position,
        concat_ws(",", *differing_columns).alias("differs_in"),
    )
    return diffs.filter(col("differs_in") != "")


def _validate_records(
    lines: DataFrame, order: list[str], scope: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse invoice and item records once and validate them, adding a rejection ``reason`` (null if valid)."""
    invoices, items = materialize_all(
        *(parse_records(lines, table) for table in _TABLES)
    )
    return constraints.validate_records(invoices, items, _TABLES, order, scope)


def _summarize_file_loads(
    lines: DataFrame, invoices: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the ``status``, ``rows_loaded`` and ``failed_line`` for each file of each export."""
    # Include header lines so that files with no records still appear in the summary.
    headers = lines.filter(
        col("file_name").isin([table.file_name for table in _TABLES])
        & (col("line_no") <= 1)
    )
    file_stats = (
        invoices.select(*_LINE_KEY, "reason")
        .union(items.select(*_LINE_KEY, "reason"))
        .unionByName(headers.select(_LINE_KEY), allowMissingColumns=True)
        .groupBy(_FILE_KEY)
        .agg(
            count_if(col("line_no") > 1).alias("records"),
            F.min(when(col("reason").isNotNull(), col("line_no"))).alias("first_bad"),
        )
    )
    is_parent = col("file_name") == INVOICES_CSV.file_name
    has_errors = col("first_bad").isNotNull()
    parent_failed = bool_or(is_parent & has_errors).over(
        Window.partitionBy("export_id")
    )
    status = (
        when(parent_failed & ~is_parent, "skipped")
        .when(has_errors, "failed")
        .otherwise("loaded")
    )
    return file_stats.withColumn("status", status).select(
        *_FILE_KEY,
        "status",
        when(col("status") == "loaded", col("records"))
        .otherwise(0)
        .alias("rows_loaded"),
        when(col("status") == "failed", col("first_bad")).alias("failed_line"),
    )
