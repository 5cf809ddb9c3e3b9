"""Export the source tables as CSV files and validate them with a round-trip import."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, IntegralType, StructField

from tallycart.errors import TotalsMismatchError
from tallycart.functions.money import sum_or_zero
from tallycart.operators.distinct import count_ids
from tallycart.session import run_concurrently
from tallycart.sources.csv_files import read_numbered_lines
from tallycart.sources.schemas import CORE_TABLES, DAY, TEXT
from tallycart.sources.shop import Shop, open_shop
from tallycart.sources.store import Store
from tallycart.workflows.csv_import import file_layouts, parse_lines, typed_rows


def loaded_table_name(table: str) -> str:
    """Return the name under which a table reloaded from its CSV dataset is stored."""
    return f"loaded_{table}"


def round_trip_csv_tables(shop: Shop, store: Store) -> None:
    """Write the five tables as CSV datasets and reload them through the CSV import.

    Both outputs are committed atomically, and only if every reloaded table matches its source.
    Empty strings may load as null. Otherwise ``TotalsMismatchError`` lists the mismatched tables.
    """
    spark = store.spark
    with store.transaction() as txn:

        def export_table(table: str) -> dict[str, object]:
            source_df = getattr(shop, table)
            observation = Observation()
            txn.replace_csv(
                table, source_df.observe(observation, *_checksum(source_df))
            )
            return observation.get

        source_checksums = run_concurrently(
            spark, (partial(export_table, table) for table in CORE_TABLES)
        )
        lines = read_numbered_lines(spark, txn.folder)
        layouts = txn.hold(file_layouts(lines))

        def reload_table(table: str) -> dict[str, object]:
            table_lines = lines.filter(col("file_name").startswith(f"{table}/"))
            typed_df = typed_rows(parse_lines(table_lines, layouts), table).select(
                CORE_TABLES[table].names
            )
            loaded_df = txn.replace(loaded_table_name(table), typed_df)
            return loaded_df.agg(*_checksum(loaded_df)).first().asDict()

        loaded_checksums = run_concurrently(
            spark, (partial(reload_table, table) for table in CORE_TABLES)
        )
        if mismatched := [
            table
            for table, expected, actual in zip(
                CORE_TABLES, source_checksums, loaded_checksums
            )
            if expected != actual
        ]:
            raise TotalsMismatchError(
                f"{table} does not load as it was written" for table in mismatched
            )


def _checksum(df: DataFrame) -> list[Column]:
    """Return row count and row hash sum aggregates for comparing tables without a shuffle.

    Empty strings are treated as null.
    """
    values = [
        nullif(c.name, lit("")) if c.dataType == TEXT else c.name for c in df.schema
    ]
    # xxhash64 skips nulls, so null flags are needed to detect a value shifting into a null column.
    row_hash = xxhash64(*values, *map(isnull, values)).cast("decimal(20)")
    return [count("*").alias("rows"), F.sum(row_hash).alias("hashes")]


def _encode_as_integer(field: StructField) -> Column:
    """Encode an exact numeric or date column as a long, keeping distinct values distinct."""
    value = col(field.name)
    if isinstance(field.dataType, DecimalType):
        value = value * 10**field.dataType.scale
    elif field.dataType == DAY:
        value = unix_date(value)
    elif not isinstance(field.dataType, IntegralType):
        raise TypeError(f"{field.name} is neither text, an exact number nor a date")
    return value.cast("long")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Return row, null and distinct counts per column, plus total characters for string columns.

    The id (first column) has the highest cardinality for a task to hold, so it gets its own pass.
    A second pass covers the other numeric and date columns, and a third the string columns. These
    two unpivot the table so each value is shuffled with just its column position (``place``).
    """
    id_field, *other_fields = df.schema
    numeric_fields = [field for field in other_fields if field.dataType != TEXT]
    text_columns = [field.name for field in other_fields if field.dataType == TEXT]
    column_names = [
        id_field.name,
        *(field.name for field in numeric_fields),
        *text_columns,
    ]
    text_offset = len(column_names) - len(text_columns)
    position = col("place")
    value = col("value")
    row_count = count("*")
    count_numeric_values = partial(
        count_ids, id_column="value", held=row_count, filled=count(value)
    )

    def unpivot(columns: Iterable[Column | str], offset: int) -> DataFrame:
        unpivoted_df = df.select(posexplode(array(*columns)).alias("place", "value"))
        return unpivoted_df.withColumn("place", position + offset)

    counts = [
        # Seed one row per column so that empty tables are profiled too.
        df.sparkSession.range(0, len(column_names), numPartitions=1).selectExpr(
            "int(id) AS place", "0L AS characters"
        ),
        count_numeric_values(df.select(id_field.name).toDF("value")).withColumn(
            "place", lit(0)
        ),
    ]
    if numeric_fields:
        counts.append(
            count_numeric_values(
                unpivot(map(_encode_as_integer, numeric_fields), 1), by=["place"]
            )
        )
    if text_columns:
        text_groups = unpivot(text_columns, text_offset).groupBy(position, value)
        counts.append(
            text_groups.agg(
                row_count.alias("held"),
                when(isnotnull(value), row_count).otherwise(0).alias("filled"),
                isnotnull(value).cast("long").alias("ids"),
                (length(value) * row_count).alias("characters"),
            )
        )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
        .groupBy(position)
        .agg(
            lit(table).alias("table_name"),
            get(lit(column_names), position).alias("column_name"),
            sum_or_zero("held").alias("total_rows"),
            sum_or_zero(col("held") - col("filled")).alias("null_values"),
            sum_or_zero("ids").alias("distinct_values"),
            when(position >= text_offset, F.sum("characters")).alias(
                "total_characters"
            ),
        )
        .drop("place")
    )


def run_source_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five tables as CSV files, reload them and profile the reloaded tables."""
    store = Store(spark, output_dir)
    round_trip_csv_tables(open_shop(spark, data_dir), store)
    profiles = (
        column_profile(store.read(loaded_table_name(table)), table)
        for table in CORE_TABLES
    )
    return reduce(DataFrame.union, profiles)
