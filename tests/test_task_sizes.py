"""Task count grows with input size to keep tasks small, regardless of session shuffle settings."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from tallycart.catalog import discover_jobs
from tallycart.operators import sizes
from tallycart.operators.joins import reduce_by_keys, lookup, summarise_by_key
from tallycart.sources.scratch import materialize
from tests.shops import generate_messy_shop
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    session_settings,
    write_shop,
)

SESSION_PARTITIONS = 2

# Jobs with high-cardinality aggregations: one group per order item, order or customer.
GROUPING_JOBS = [
    "customer_profile_table",
    "category_performance",
    "core_reports",
    "report_reconciliation",
    "category_profit_after_returns",
    "top_products_per_category",
    "category_dashboard_cube",
]


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizes, "INPUT_BYTES_PER_TASK", 2048, raising=False)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(SESSION_PARTITIONS),
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def run(spark, messy_dir, monkeypatch):
    """Provide a job runner returning the result and max partitions per (shuffle type, first key)."""
    write_plans = []

    def record_write(writer, path, write=DataFrameWriter.parquet):
        write_plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, path)

    def run_job(job):
        result = discover_jobs()[job](spark, messy_dir)
        plans = "\n".join(
            [*write_plans, result._jdf.queryExecution().executedPlan().toString()]
        )
        shuffles = re.findall(
            r"Exchange (hash|range)partitioning\((\w+)#.*, (\d+)\), ", plans
        )
        shuffles.sort(key=lambda shuffle: int(shuffle[2]))
        return result, {(kind, key): int(count) for kind, key, count in shuffles}

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return run_job


def largest_task(frame):
    return frame.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, 0, id)"])
def test_lookup_partition_size_stays_bounded_as_input_grows(spark, key):
    def run_lookup(num_rows):
        ids = spark.range(0, num_rows, numPartitions=1)
        order_items = materialize(
            ids.selectExpr("id AS order_id", f"{key} AS product_id")
        )
        result = lookup(order_items, materialize(ids.toDF("product_id")), "product_id")
        assert result.count() == num_rows
        return result

    assert largest_task(run_lookup(12_000)) < 2 * largest_task(run_lookup(2_000))


def test_source_of_unknown_size_uses_session_shuffle_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)], 1), "key long")
    assert lookup(df, df, "key").rdd.getNumPartitions() <= SESSION_PARTITIONS


@pytest.mark.parametrize(
    "job",
    [
        "top_products_per_category",
        "customer_profile_table",
        "category_performance",
        "report_reconciliation",
        "category_profit_after_returns",
        "category_dashboard_cube",
    ],
)
def test_order_items_join_partitions_scale_with_input(run, messy_dir, job):
    result, partitions = run(job)
    assert partitions["hash", "order_id"] > SESSION_PARTITIONS
    assert_matches_sql(result, job, messy_dir)


def test_reduce_by_keys_matches_group_by_and_distributes_hot_key(spark):
    def combine(partial_df, by):
        agg_inputs.append(partial_df)
        return partial_df.groupBy(*by).agg(F.sum("amount").alias("amount"))

    agg_inputs = []
    ids = spark.range(0, 8000, numPartitions=8)
    df = materialize(
        ids.selectExpr("if(id % 2 = 0, 0, nullif(id, 1)) AS key", "id AS amount")
    )
    result = reduce_by_keys(df, ["key"], combine, keys_from=df)
    assert_same_rows(
        collect_rows(result), collect_rows(df.groupBy("key").sum("amount"))
    )
    assert max(map(largest_task, agg_inputs)) < 2500


def test_category_stream_aggregation_and_sort_partitions_scale_with_input(
    run, messy_dir
):
    result, partitions = run("stream_category_performance")
    assert partitions["hash", "order_id"] > SESSION_PARTITIONS
    assert partitions["range", "order_id"] > SESSION_PARTITIONS
    assert_matches_sql(result, "stream_category_performance", messy_dir)


def test_category_stream_matches_sql_across_batches_with_small_tasks(spark, tmp_path):
    job = "stream_category_performance"
    tables = generate_messy_shop(seed=3, orders=600)
    streamed_tables = {table: tables.pop(table) for table in ("orders", "order_items")}
    data_dir = write_shop(tmp_path / "in", **tables)
    for batch in range(2):
        for table, rows in streamed_tables.items():
            add_file(data_dir, table, rows[batch::2])
        assert_matches_sql(
            discover_jobs()[job](spark, data_dir, tmp_path / "out"), job, data_dir
        )


def test_recommendation_scoring_partitions_scale_with_input(run, monkeypatch):
    result, partitions = run("product_recommendations")
    plan = result._jdf.queryExecution().executedPlan().toString()
    (scoring_partitions,) = re.findall(
        r"hashpartitioning\(customer_id#\w+, product_id#\w+, (\d+)\)", plan
    )
    assert int(scoring_partitions) > SESSION_PARTITIONS
    assert partitions["hash", "order_id"] > SESSION_PARTITIONS
    monkeypatch.setattr(sizes, "INPUT_BYTES_PER_TASK", 2**40)
    assert_same_rows(
        collect_rows(result), collect_rows(run("product_recommendations")[0])
    )


def test_core_reports_join_partitions_scale_with_input(run, monkeypatch):
    result, partitions = run("core_reports")
    assert partitions["hash", "order_id"] > SESSION_PARTITIONS
    monkeypatch.setattr(sizes, "INPUT_BYTES_PER_TASK", 2**40)
    assert_same_rows(collect_rows(result), collect_rows(run("core_reports")[0]))


@pytest.fixture(scope="module")
def even_tables():
    """Return shop tables without hot keys."""
    return {
        "customers": [
            (i, f"region {i % 3}", "search", "2023-01-01") for i in range(300)
        ],
        "products": [(i, f"category {i % 7}", 10 + i % 9, "toy") for i in range(400)],
        "orders": [
            (
                i,
                i % 290,
                "2024-07-01",
                2024,
                7,
                i,
                i % 40,
                i % 2,
                "AB"[i % 2],
                "mobile",
                "web",
            )
            for i in range(800)
        ],
        "order_items": [(i, i // 2, i % 400, i % 50) for i in range(1600)],
    }


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory, even_tables):
    return write_shop(tmp_path_factory.mktemp("even"), **even_tables)


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory, even_tables):
    """Write skewed tables: hot and null customer IDs, a much-duplicated order and a huge order."""
    orders = even_tables["orders"]
    order_items = even_tables["order_items"]
    hot_orders = [(1000 + i, 5 if i % 2 else None, *orders[i][2:]) for i in range(600)]
    hot_items = [(2000 + i % 300, 9, i % 300, i % 5 or None) for i in range(500)]
    skewed = {
        "orders": orders + hot_orders + [orders[7]] * 300,
        "order_items": order_items + hot_items,
    }
    return write_shop(tmp_path_factory.mktemp("skewed"), **even_tables | skewed)


@pytest.mark.parametrize("job", GROUPING_JOBS)
def test_id_shuffles_override_session_partition_count(
    spark, even_dir, monkeypatch, job
):
    frames = []

    def record_write(writer, path, write=DataFrameWriter.parquet):
        frames.append(writer._df)
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    frames.append(discover_jobs()[job](spark, even_dir))
    plans = "\n".join(
        frame._jdf.queryExecution().executedPlan().toString() for frame in frames
    )
    id_shuffle_regex = (
        r"Exchange hashpartitioning\(.*\b(?:item|order|customer)_id#.*, (\d+)\), "
    )
    assert min(map(int, re.findall(id_shuffle_regex, plans))) > SESSION_PARTITIONS


@pytest.mark.parametrize("job", GROUPING_JOBS)
def test_task_size_does_not_change_results_on_skewed_data(
    spark, skewed_dir, monkeypatch, job
):
    result = discover_jobs()[job](spark, skewed_dir)
    monkeypatch.setattr(sizes, "INPUT_BYTES_PER_TASK", 2**40)
    expected = discover_jobs()[job](spark, skewed_dir)
    assert result.dtypes == expected.dtypes
    assert_same_rows(collect_rows(result), collect_rows(expected))


@pytest.mark.parametrize("hot", ["0", "null"])
def test_summarise_by_key_distributes_hot_key_across_partitions(spark, hot):
    def summarise(input_df):
        agg_inputs.append(input_df)
        return input_df.groupBy("key").agg(count_distinct("amount"), avg("amount"))

    agg_inputs = []
    ids = spark.range(0, 8000, numPartitions=8)
    df = materialize(
        ids.selectExpr(f"if(id % 2 = 0, {hot}, id div 4) AS key", "id AS amount")
    )
    result = summarise_by_key(df, "key", summarise)
    assert max(map(largest_task, agg_inputs)) < 2500
    assert_same_rows(collect_rows(result), collect_rows(summarise(df)))


def test_order_items_aggregation_reuses_join_partitioning(spark, even_dir):
    result = discover_jobs()["category_performance"](spark, even_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    after_join, join, _ = plan.partition("SortMergeJoin [order_id")
    assert join and "hashpartitioning(order_id" not in after_join


@pytest.mark.parametrize(
    "job", ["category_dashboard_cube", "category_performance_slice"]
)
def test_sampling_does_not_trigger_customer_join(spark, even_dir, monkeypatch, job):
    sampled_plans = []

    def record_sample(frame, fraction, seed, sample=DataFrame.sample):
        sampled_plans.append(frame._jdf.queryExecution().analyzed().toString())
        return sample(frame, fraction, seed=seed)

    monkeypatch.setattr(DataFrame, "sample", record_sample)
    assert_matches_sql(discover_jobs()[job](spark, even_dir), job, even_dir)
    assert len(sampled_plans) == 2 and not any("Join" in plan for plan in sampled_plans)
