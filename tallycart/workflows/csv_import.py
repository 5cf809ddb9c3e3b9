"""Import raw CSV lines into typed tables and reconcile the line counts.

A file's folder name determines its target table. Its first line is the header, which must list
each of the table's columns exactly once, in any order; extra columns are ignored. Invalid lines are
written to ``rejected_lines`` with a reason. Unparseable values other than the id load as null, and
lines are not deduplicated. Every row keeps its source file name and line number for lineage.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from tallycart.errors import TotalsMismatchError
from tallycart.functions.csv_fields import field_text, parse_field, raw_fields
from tallycart.operators.joins import lookup
from tallycart.session import run_concurrently
from tallycart.sources.csv_files import read_numbered_lines
from tallycart.sources.schemas import CORE_TABLES, TRUNCATED_COLUMN_NAMES, ID
from tallycart.sources.shop import open_shop
from tallycart.sources.store import Store, Transaction

REJECTED_LINES = "rejected_lines"
IMPORTED_FILES = "imported_files"

BYTE_ORDER_MARK = "\ufeff"


def _belongs_to(table: str) -> Column:
    return col("file_name").startswith(f"{table}/")


def _table_name() -> Column:
    return coalesce(*(when(_belongs_to(table), table) for table in CORE_TABLES))


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _restore_column_name(name: Column) -> Column:
    return coalesce(
        *(
            when(name == truncated, full)
            for full, truncated in TRUNCATED_COLUMN_NAMES.items()
        ),
        name,
    )


def file_layouts(lines: DataFrame) -> DataFrame:
    """Return the field count (``width``) and column positions (``places``) of each valid header."""
    # Spark may validate the names before filtering to header rows, so avoid splitting other lines.
    is_header = col("line_no") == 1
    header = when(is_header, regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", ""))
    expected_columns = coalesce(
        *(
            when(_belongs_to(table), ",".join(schema.names))
            for table, schema in CORE_TABLES.items()
        )
    )

    def appears_once(column: Column) -> Column:
        return size(F.filter("names", lambda name: name == column)) == 1

    def get_position(column: Column) -> Column:
        return (array_position("names", column) - 1).cast("int")

    return (
        lines.filter(is_header)
        .select(
            "file_name",
            transform(
                transform(raw_fields(header), field_text), _restore_column_name
            ).alias("names"),
            split(expected_columns, ",").alias("declared"),
        )
        .filter(isnotnull("names") & forall("declared", appears_once))
        .select(
            "file_name",
            size("names").alias("width"),
            transform("declared", get_position).alias("places"),
        )
    )


def _field(column_index: int) -> Column:
    return get("fields", get("places", column_index))


def parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Split data lines into ``fields`` and add a rejection ``reason``, null for valid lines."""
    reason = (
        when(isnull("places") & isnull(_table_name()), "unknown_table")
        .when(isnull("places"), "unusable_header")
        .when(isnull("fields"), "invalid_csv")
        .when(size("fields") != col("width"), "wrong_field_count")
        .when(isnull(parse_field(_field(0), ID)), "unreadable_id")
    )
    # Wrap the split in a generator so Spark does not re-evaluate it in every filter that uses it.
    fields = explode(array(raw_fields(col("line_text"))))
    data_lines = lines.filter(_is_data_line())
    return (
        lookup(
            data_lines,
            layouts,
            "file_name",
            "left",
            spread_by=["line_no"],
            keys_from=lines,
        )
        .withColumn("fields", fields)
        .withColumn("reason", reason)
    )


def typed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Cast the valid parsed lines to the declared schema of ``table``."""
    schema = CORE_TABLES[table]
    raw_df = parsed.filter(isnull("reason")).select(
        "file_name",
        "line_no",
        *(_field(i).alias(name) for i, name in enumerate(schema.names)),
    )
    return raw_df.withColumns(
        {c.name: parse_field(col(c.name), c.dataType) for c in schema}
    )


def import_lines(
    lines: DataFrame, store: Store, tables: Sequence[str] | None = None
) -> None:
    """Incrementally load new files into the store, optionally limited to ``tables``.

    Loaded rows, rejected lines and the file log are committed atomically, so retrying an
    interrupted run does not load anything twice. Files are identified by name and must be
    complete the first time they are imported.
    """
    if tables:
        lines = lines.filter(reduce(or_, map(_belongs_to, tables)))
    with store.transaction() as txn:
        if IMPORTED_FILES in store:
            imported_files = store.read(IMPORTED_FILES).select("file_name")
            new_lines = lookup(
                lines, imported_files, "file_name", "left_anti", spread_by=["line_no"]
            )
            lines = txn.hold(new_lines)
            if lines.isEmpty() and all(
                table in store for table in tables or CORE_TABLES
            ):
                return
        layouts = txn.hold(file_layouts(lines))

        def load_table(table: str) -> DataFrame:
            parsed = parse_lines(lines.filter(_belongs_to(table)), layouts)
            return txn.append(table, typed_rows(parsed, table))

        def write_rejects() -> DataFrame:
            rejects = parse_lines(lines, layouts).filter(isnotnull("reason"))
            return txn.append(REJECTED_LINES, rejects.select(*lines.columns, "reason"))

        load_tasks = [partial(load_table, table) for table in tables or CORE_TABLES]
        rejected_df, *loaded_dfs = run_concurrently(
            store.spark, [write_rejects, *load_tasks]
        )
        _reconcile_line_counts(txn, lines, loaded_dfs, rejected_df)


def _reconcile_line_counts(
    txn: Transaction,
    lines: DataFrame,
    loaded_dfs: Sequence[DataFrame],
    rejected_df: DataFrame,
) -> None:
    """Record per-file counts, and raise unless loaded plus rejected lines equal the data lines."""
    entries = [
        lines.select("file_name", when(_is_data_line(), "data_lines").alias("entry")),
        rejected_df.select("file_name", lit("rejected_lines")),
        *(df.select("file_name", lit("loaded_rows")) for df in loaded_dfs),
    ]
    count_columns = ("data_lines", "loaded_rows", "rejected_lines")
    file_counts = txn.append(
        IMPORTED_FILES,
        reduce(DataFrame.union, entries)
        .groupBy("file_name")
        .agg(*(count_if(col("entry") == name).alias(name) for name in count_columns))
        .select("file_name", _table_name().alias("table_name"), *count_columns),
    )
    if mismatch := file_counts.filter(
        "data_lines != loaded_rows + rejected_lines"
    ).head():
        raise TotalsMismatchError([f"lines are unaccounted for: {mismatch.asDict()}"])


def read_import_lines(spark: SparkSession, data_dir: str, raw_files: bool) -> DataFrame:
    """Read the input lines from the CSV lines table in ``data_dir`` or the raw files under it."""
    return (
        read_numbered_lines(spark, data_dir)
        if raw_files
        else open_shop(spark, data_dir).csv_lines
    )


def run_import_csv_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_files: bool = False,
) -> DataFrame:
    """Import all five tables and return the loaded and rejected line counts per file."""
    store = Store(spark, output_dir)
    import_lines(read_import_lines(spark, data_dir, raw_files), store)
    return store.read(IMPORTED_FILES)


def run_import_csv_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_files: bool = False,
    table: str = "customers",
) -> DataFrame:
    """Import one table and return its typed rows, with truncated column names restored."""
    store = Store(spark, output_dir)
    import_lines(read_import_lines(spark, data_dir, raw_files), store, [table])
    return store.read(table)


def run_import_csv_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_files: bool = False,
) -> DataFrame:
    """Import the order files as typed rows with their source file name and line number."""
    return run_import_csv_table(spark, data_dir, output_dir, raw_files, "orders")
