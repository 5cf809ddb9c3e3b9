"""Test source table reads and lossless, atomic writes of results."""

import csv
import random
import re
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tallycart import Store, open_shop
from tallycart.errors import SchemaMismatchError
from tallycart.sources import csv_files, files
from tallycart.sources.scratch import materialize, get_scratch_root
from tallycart.sources.shop import validate_table_schemas
from tallycart.sources.store import publish
from tests.shops import order
from tests.support import (
    add_file,
    assert_same_rows,
    read_rows_in_file_order,
    collect_rows,
    session_settings,
    write_shop,
)

# Synthetic values covering CSV serialization edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " pad ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\\",
    '\\"',
    "#x",
    "null",
    "Café",
    "🌿",
    "\t",
]


def test_truncated_and_full_column_names_are_merged(spark, tmp_path):
    data_dir = write_shop(tmp_path, customers=[(1, "North", "Search", "2024-01-01")])
    new_customer_df = open_shop(spark, data_dir).customers.withColumn(
        "customer_id", lit(2).cast("long")
    )
    new_customer_df.write.mode("append").parquet(f"{data_dir}/shop_customers.parquet")
    result_df = open_shop(spark, data_dir).customers.select(
        "customer_id", "acquisition_channel"
    )
    assert_same_rows(collect_rows(result_df), [(1, "Search"), (2, "Search")])


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    products = spark.createDataFrame(
        [], "product_id long, margin_pct double, product_name string"
    )
    products.write.parquet(f"{tmp_path}/shop_products.parquet")
    with pytest.raises(SchemaMismatchError) as exc_info:
        validate_table_schemas(spark, str(tmp_path), ["products"])
    assert exc_info.value.problems == [
        "products.category is missing",
        "products.margin_pct is double, not decimal(5,2)",
    ]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [None, 0.0, -0.01, 12345678.9, 10.0**7, -98765432109.87]
    rows = [
        (
            text,
            numbers[n % 6],
            Decimal("-9999999999999999.99"),
            date(1 + n, 2, 28),
            text,
        )
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = spark.createDataFrame(
        rows, "a string, b double, c decimal(18,2), d date, e string"
    )
    csv_files.write_csv(df, f"{tmp_path}/out")
    assert_same_rows(
        collect_rows(csv_files.read_csv(spark, f"{tmp_path}/out", df.schema)), rows
    )

    records = []
    for path in sorted((tmp_path / "out").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    assert [record["a"] for record in records] == [
        text or "" for text in EDGE_CASE_STRINGS
    ]
    assert [r["b"] for r in records[3:6]] == [
        "12345678.9",
        "10000000.0",
        "-98765432109.87",
    ]


def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path):
    add_file(tmp_path, "orders", [order(1, 1, "2024-01-01", 5)])
    renamed_df = open_shop(spark, str(tmp_path)).orders.withColumnRenamed(
        "net_amount", "amount"
    )
    materialize(renamed_df).write.mode("overwrite").parquet(
        f"{tmp_path}/shop_orders.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="orders.net_amount is missing"):
        open_shop(spark, str(tmp_path)).orders.collect()


def test_csv_publish_preserves_row_order_and_output_path(spark, tmp_path):
    root = f"{tmp_path}/100% a+b"
    for num_rows in (30, 60):
        # Later files are larger, so Spark would read them first by default.
        df = spark.range(0, num_rows, numPartitions=6).selectExpr(
            "id * 37 % 60 AS n", "repeat('x', id) AS pad"
        )
        assert collect_rows(publish(df, "rows", root, as_csv=True)) == collect_rows(df)
        result_df = csv_files.read_csv(spark, f"{root}/datasets/rows", df.schema)
        assert collect_rows(read_rows_in_file_order(result_df)) == collect_rows(df)


@pytest.mark.parametrize("moves_done", range(4))
def test_failed_move_leaves_no_partial_datasets(
    spark, tmp_path, monkeypatch, moves_done
):
    def publish_datasets(num_rows):
        with Store(spark, tmp_path).transaction() as txn:
            for name in ("left", "right"):
                txn.replace_csv(name, spark.range(0, num_rows, numPartitions=2))

    def get_published_row_counts():
        return [
            spark.read.csv(str(p), header=True).count()
            for p in tmp_path.glob("datasets/*")
        ]

    def failing_move(*args):
        if next(move_counter) == moves_done:
            raise RuntimeError("simulated stop")
        files.move(*args)

    publish_datasets(2)
    move_counter = count()
    monkeypatch.setattr("tallycart.sources.store.move", failing_move)
    with pytest.raises(RuntimeError):
        publish_datasets(4)
    reopened = Store(spark, tmp_path)
    assert set(get_published_row_counts()) <= {2, 4}
    assert [reopened.read(name).count() for name in reopened.tables] == [4, 4]
    publish_datasets(6)
    assert get_published_row_counts() == [6, 6]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    contents = {
        "orders/big 1+2%.csv": [f"line {n}" * (n % 3) for n in range(500)],
        "top.csv": ["only"],
    }
    for name, lines in contents.items():
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        result = collect_rows(
            csv_files.read_numbered_lines(spark, f"{tmp_path}/in box/")
        )
    expected = [
        (name, *line)
        for name, lines in contents.items()
        for line in enumerate(lines, 1)
    ]
    assert_same_rows(result, expected)


def split_csv_records(lines):
    """Yield (line number, text) for each shortest valid CSV record, falling back to one line."""
    field_re = r'"(?:[^"]|"")*"|[^,"\n]*'
    is_record, start = (
        re.compile(rf"(?:{field_re})(?:,(?:{field_re}))*\r?").fullmatch,
        0,
    )
    while start < len(lines):
        candidate_ends = range(start + 1, len(lines) + 1)
        end = next(
            (n for n in candidate_ends if is_record("\n".join(lines[start:n]))),
            start + 1,
        )
        yield start + 1, "\n".join(lines[start:end]).removesuffix("\r")
        start = end


@pytest.mark.usefixtures("as_if_large")
def test_multiline_records_span_file_splits_unless_quotes_are_malformed(
    spark, tmp_path
):
    # Synthetic records, both valid and deliberately malformed.
    valid = [
        "1,a",
        '2,"a,b"',
        '3,"x\n7,Fake\n"',
        '"\n\n""\r\n",4\r',
        '5,"a\nb","\n,"',
        "",
    ]
    rng = random.Random(0)
    contents = {
        "whole.csv": rng.choices(valid, k=150),
        "broken.csv": rng.choices([*valid, '6,32" screen', '8,"never closed'], k=150),
        "long.csv": ['1,"' + "line\n" * 200 + '"', '2,"open', *["3,plain"] * 100],
    }
    for name, records in contents.items():
        (tmp_path / name).write_bytes(
            "".join(f"{record}\n" for record in records).encode()
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        result = collect_rows(csv_files.read_numbered_lines(spark, str(tmp_path)))
    expected = [
        (name, *record)
        for name, records in contents.items()
        for record in split_csv_records("\n".join(records).split("\n"))
    ]
    assert sum(name != "broken.csv" for name, *_ in expected) == 150 + 102
    assert_same_rows(result, expected)


def test_transaction_is_atomic(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.transaction(step=1) as txn:
        txn.replace("left", spark.range(1))
        txn.append("right", spark.range(2))
    with pytest.raises(RuntimeError), store.transaction(step=2) as txn:
        txn.replace("left", spark.range(10))
        assert Store(spark, tmp_path).read("left").count() == 1
        raise RuntimeError("stopped")

    reopened = Store(spark, tmp_path)
    assert (reopened.version, reopened.notes, reopened.tables) == (
        1,
        {"step": 1},
        ["left", "right"],
    )
    snapshot_df = reopened.read("left")
    with reopened.transaction() as txn:
        txn.replace("left", spark.range(3))
        txn.append("right", spark.range(4))
    assert [
        Store(spark, tmp_path).read(name).count() for name in ("left", "right")
    ] == [3, 6]
    assert snapshot_df.count() == 1
    assert [spark.read.parquet(path).count() for path in reopened.unused_paths()] == [
        1,
        10,
    ]


def test_stale_writer_cannot_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    stale_store = Store(spark, tmp_path)
    with store.transaction() as txn:
        txn.replace("table", spark.range(1))
    with pytest.raises(FileExistsError), stale_store.transaction() as txn:
        txn.replace("table", spark.range(2))
    assert Store(spark, tmp_path).read("table").count() == 1


def test_transaction_removes_only_its_own_intermediate_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    with Store(spark, tmp_path).transaction() as txn:
        staged_df = txn.hold(spark.range(3))
        paths = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert paths and all(path.exists() for path in paths)
        txn.replace("table", staged_df)
    assert not any(path.exists() for path in paths)
    assert (tmp_path / "keep.txt").exists()


def test_materialize_writes_to_shared_scratch_directory(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(scratch_root in uri for uri in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local"])
@pytest.mark.parametrize("default", ["file:", "hdfs:"])
def test_cluster_requires_shared_scratch_directory(monkeypatch, master, default):
    monkeypatch.setattr(
        "tallycart.sources.scratch.absolute", lambda spark, path: default + path
    )
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, sparkUser=lambda: "me"
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    if (master, default) == ("yarn", "file:"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_root(session)
    else:
        assert get_scratch_root(session) == f"{default}/tmp/tallycart-me"
