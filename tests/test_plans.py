"""Test that physical plans scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tallycart.catalog import discover_jobs
from tallycart.operators.joins import find_hot_key_hashes
from tallycart.sources.scratch import materialize
from tests.support import assert_matches_sql, session_settings, write_shop

JOBS = discover_jobs()

# Jobs whose naive implementation would cross join all rows with each other or a one-row aggregate.
CROSS_JOIN_JOBS = [
    "above_average_customers",
    "above_average_spenders",
    "approx_category_buyer_overlap",
    "channel_value_curve",
    "daily_revenue_rolling",
    "ab_test_bootstrap_interval",
    "marketing_budget_reallocation",
    "orders_upsert",
    "product_pair_affinity",
    "product_recommendations",
    "spend_concentration",
]


def plan_of(frame):
    with session_settings(
        frame.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, messy_dir, monkeypatch):
    """Provide a job runner that returns the physical plans of the result and all written tables."""
    captured_dfs = []
    for file_format in ("parquet", "csv"):

        def spy_write(
            writer, path, original_write=getattr(DataFrameWriter, file_format)
        ):
            captured_dfs.append(writer._df)
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, file_format, spy_write)

    def spy_checkpoint(frame, original_checkpoint=DataFrame.checkpoint):
        captured_dfs.append(frame.select("*"))
        return original_checkpoint(frame)

    monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)

    def run_job(job, *args):
        return "\n".join(
            map(plan_of, [JOBS[job](spark, messy_dir, *args), *captured_dfs])
        )

    return run_job


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", CROSS_JOIN_JOBS)
def test_plan_has_no_cross_join_broadcast_or_row_wise_python_udf(plans_of, job):
    assert not re.findall(r"Cartesian\w+|Broadcast\w+|BatchEvalPython", plans_of(job))


def test_ab_test_date_and_variant_filters_are_pushed_down(plans_of):
    (filters,) = re.findall(
        r"FileScan parquet.*PushedFilters: (.*)", plans_of("ab_test_overall")
    )
    assert "GreaterThanOrEqual(order_date,2024-06-01)" in filters
    assert "In(ab_variant, [A,B])" in filters


@pytest.mark.usefixtures("as_if_large")
def test_salting_preserves_predicate_pushdown_and_column_pruning(plans_of):
    plan = plans_of("category_performance_slice")
    assert "_fact_lane" in plan
    assert "EqualTo(order_year,2024)" in plan and "In(channel, [app,web])" in plan
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert not re.findall("product_name|net_amount|signup_date|item_id", read_schemas)


def test_top_customers_avoids_global_sort(plans_of):
    plan = plans_of("top_customers_by_spend")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job", ["top_products_per_category", "product_recommendations"]
)
def test_top_n_per_group_limit_is_applied_before_shuffle(plans_of, job):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plans_of(job))


def test_buyer_rollup_reads_only_stored_sketches(spark, messy_dir):
    files = JOBS["approx_buyers_rollup"](spark, messy_dir).inputFiles()
    assert files and all("monthly_buyer_sketches" in path for path in files)


def test_reconciliation_skips_report_sorts(plans_of):
    assert "rangepartitioning" not in plans_of("report_reconciliation")


def test_sampling_detects_only_hot_keys(spark):
    keys_df = materialize(
        spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id div 50) AS key")
    )
    (hot_key_hash,) = spark.range(-1, 0).selectExpr("xxhash64(id)").first()
    assert find_hot_key_hashes(keys_df, ["key"]) == []
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert find_hot_key_hashes(keys_df, ["key"]) == [hot_key_hash]
        assert find_hot_key_hashes(keys_df.filter("key >= 0"), ["key"]) == []


@pytest.mark.usefixtures("as_if_large")
def test_multi_file_export_is_sorted_once(spark, plans_of, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "70"}):
        plans = plans_of("order_line_dataset", tmp_path)
    assert len(list(tmp_path.glob("datasets/*/*.csv"))) > 64
    assert (
        plans.count("Exchange rangepartitioning") == 1 and "FileScan csv" not in plans
    )


@pytest.fixture
def sampled(monkeypatch, as_if_large):
    """Capture the physical plans of DataFrames sampled for hot key detection."""
    plans = []

    def spy_sample(frame, fraction, seed, original_sample=DataFrame.sample):
        plans.append(plan_of(frame))
        return original_sample(frame, fraction, seed=seed)

    monkeypatch.setattr(DataFrame, "sample", spy_sample)
    return plans


@pytest.mark.parametrize(
    "job, tables", [("category_performance", 1), ("order_line_dataset", 2)]
)
def test_job_samples_each_table_once(spark, messy_dir, sampled, job, tables):
    JOBS[job](spark, messy_dir)
    assert len(sampled) == tables


def test_exploded_dataframes_are_not_computed_for_sampling(spark, worked_dir, sampled):
    JOBS["frequent_product_bundles"](spark, worked_dir)
    assert sampled == []
    JOBS["product_recommendations"](spark, worked_dir)
    assert sampled and not any("Generate" in plan for plan in sampled)


def test_csv_round_trip_avoids_full_shuffle_of_lines_and_values(
    spark, tmp_path, monkeypatch
):
    shuffles = []

    def collect_shuffle_columns(node):
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        for index in range(node.children().size()):
            collect_shuffle_columns(node.children().apply(index))

    def spy_write(writer, path, original_write=DataFrameWriter.parquet):
        collect_shuffle_columns(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    data_dir = write_shop(
        tmp_path, products=[(1, "Toys", 5, "two\nlines"), (2, "Toys", 5, "one")]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        profile_df = JOBS["source_csv_round_trip"](spark, data_dir)
    assert shuffles and not any(
        {"line_text", "block"} <= columns for columns in shuffles
    )
    assert "Expand" not in plan_of(profile_df)
    assert_matches_sql(profile_df, "source_csv_round_trip", data_dir)
