"""Read source tables from ``shop_<table>.parquet`` files or directories in a data directory."""

from collections.abc import Callable, Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructField, StructType

from tallycart.errors import SchemaMismatchError
from tallycart.operators.sizes import input_bytes
from tallycart.sources.files import exists
from tallycart.sources.schemas import CORE_TABLES, TABLES, get_column_aliases

# Approximate micro-batch input size per cluster core.
STREAM_BYTES_PER_CORE = 128 * 2**20

# Table size in bytes at the last schema validation, keyed by (data directory, table name).
_CHECKED_SIZES: dict[tuple[str, str], int] = {}


class Shop:
    """The shop's source tables, each loaded lazily by calling ``loader`` with the table name."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = loader

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer account."""
        return self._load("customers")

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order per load. Reloading an order produces an exact duplicate."""
        return self._load("orders")

    @cached_property
    def order_items(self) -> DataFrame:
        """One row per order line per load."""
        return self._load("order_items")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product."""
        return self._load("products")

    @cached_property
    def marketing(self) -> DataFrame:
        """One row per campaign per load."""
        return self._load("marketing")

    @cached_property
    def order_feed(self) -> DataFrame:
        """One row per delivered CDC event, containing the order's full after-image."""
        return self._load("order_feed")

    @cached_property
    def csv_lines(self) -> DataFrame:
        """One row per line of a CSV file awaiting import."""
        return self._load("csv_lines")


def open_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Return a ``Shop`` backed by the tables in ``data_dir``."""
    return Shop(partial(read_table, spark, data_dir))


def _file_name(table: str) -> str:
    return f"shop_{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, restoring truncated column names.

    Column aliases are coalesced, so a table can mix files with truncated and full names. Spark
    would read a missing column as nulls, so the schema is validated on this process's first read
    and whenever the table size changes. Validation may raise ``SchemaMismatchError``.
    """
    declared_schema = TABLES[table]
    read_schema = StructType(
        [
            StructField(name, field.dataType)
            for field in declared_schema
            for name in get_column_aliases(field.name)
        ]
    )
    df = spark.read.schema(read_schema).parquet(f"{data_dir}/{_file_name(table)}")
    size_bytes = input_bytes(df)
    if size_bytes and _CHECKED_SIZES.get((data_dir, table)) != size_bytes:
        validate_table_schemas(spark, data_dir, [table])
        _CHECKED_SIZES[data_dir, table] = size_bytes
    if read_schema == declared_schema:
        return df
    return df.select(
        *(
            coalesce(*get_column_aliases(name)).alias(name)
            for name in declared_schema.names
        )
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``orders``, ``order_items`` or ``order_feed`` as a streaming file source."""
    if exists(spark, f"{data_dir}/{_file_name(table)}"):
        # A batch read validates the schema of the existing files.
        read_table(spark, data_dir, table)
    # By default, Spark ignores new files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(TABLES[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * STREAM_BYTES_PER_CORE)
    # The braces make the path a glob, the only form in which a file source accepts a single file.
    return reader.parquet(f"{data_dir}/{{{_file_name(table)}}}")


def tables_in(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the declared tables that exist in ``data_dir``."""
    return [
        table for table in TABLES if exists(spark, f"{data_dir}/{_file_name(table)}")
    ]


def validate_table_schemas(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = CORE_TABLES
) -> None:
    """Raise ``SchemaMismatchError`` listing any columns that are missing or have the wrong type."""
    errors = []
    for table in tables:
        actual_dtypes = dict(
            spark.read.parquet(f"{data_dir}/{_file_name(table)}").dtypes
        )
        for field in TABLES[table]:
            expected_type = field.dataType.simpleString()
            alias_types = [
                actual_dtypes[name]
                for name in get_column_aliases(field.name)
                if name in actual_dtypes
            ]
            if not alias_types:
                errors.append(f"{table}.{field.name} is missing")
            errors += [
                f"{table}.{field.name} is {dtype}, not {expected_type}"
                for dtype in alias_types
                if dtype != expected_type
            ]
    if errors:
        raise SchemaMismatchError(errors)
