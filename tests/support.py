"""Helpers for writing small test datasets and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema

from tallycart.catalog import get_reference_sql
from tallycart.operators import components, itemsets, joins
from tallycart.sources.schemas import TRUNCATED_COLUMN_NAMES, TABLES

ROWS_PER_FILE = 200

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def add_file(data_dir, table, rows):
    """Append rows (tuples or dicts) to a table as a Parquet file with truncated column names."""
    schema = to_arrow_schema(TABLES[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    columns = {
        TRUNCATED_COLUMN_NAMES.get(field.name, field.name): pa.array(
            [
                None if (value := row.get(field.name)) is None else str(value)
                for row in records
            ],
            pa.string(),
        ).cast(field.type)
        for field in schema
    }
    table_dir = Path(data_dir) / f"shop_{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_shop(data_dir, **tables):
    """Write all source tables and return the data directory. Omitted tables are written empty."""
    for table in TABLES:
        rows = tables.get(table, [])
        for start in range(0, max(len(rows), 1), ROWS_PER_FILE):
            add_file(data_dir, table, rows[start : start + ROWS_PER_FILE])
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"shop_{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW shop_{table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(data_dir, sql):
    """Run a DuckDB query against the source tables and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df):
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize, row)) for row in df.collect()]


def read_rows_in_file_order(df):
    """Sort a CSV dataset by file name, then by row position within each file."""
    return df.orderBy(col("_metadata.file_name"), monotonically_increasing_id())


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected, ordered=False):
    """Assert that rows are equal, tolerating floating-point error but not a one-cent difference."""
    if not ordered:
        found = sorted(found, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"


def assert_matches_sql(result_df, job_name, data_dir):
    """Assert that the schema and rows match the job's reference SQL, including any ORDER BY."""
    sql = get_reference_sql(job_name)
    with connect_duckdb(data_dir) as connection:
        sql_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
        expected = connection.sql(sql).fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in sql_schema
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(
        collect_rows(result_df),
        expected,
        ordered=bool(re.search("^ORDER BY", sql, re.M)),
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def count_input_rows(spark, action):
    """Run ``action`` and return the number of rows its tasks read, excluding shuffle reads."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


@contextmanager
def large_table_paths(spark):
    """Force large-table code paths on small data: skew handling, many tasks, no auto-broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(joins, "MIN_SAMPLE_FRACTION", 1.0)
        patch.setattr(joins, "HOT_KEY_SHARE", 0.0)
        patch.setattr(joins, "MIN_SAMPLED_ROWS", 8)
        patch.setattr(itemsets, "BASKET_WIDTH", 3)
        patch.setattr(components, "EDGES_PER_TASK", 20)
        yield
