"""Tests that jobs handle all-null tables and can be run from the CLI."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import lit, unhex

from tallycart import Store
from tallycart.cli import main
from tallycart.llm.__main__ import JOBS
from tallycart.llm.tables import read_table, size_shuffles_for_corpus, sanitize_text


def test_every_job_preserves_row_count_on_all_null_input(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages"):
        dtypes = read_table(spark, sample_dir, name).dtypes
        null_columns = (lit(None).cast(dtype).alias(column) for column, dtype in dtypes)
        spark.range(3).coalesce(1).select(*null_columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda job: len(job(spark, str(tmp_path)).collect()), JOBS.values()
        )
    assert dict(zip(JOBS, row_counts)) == dict.fromkeys(JOBS, 3) and len(JOBS) == 10


def test_sanitize_text_replaces_invalid_utf8(spark):
    corrupt = unhex(lit("61FF62")).cast("string")
    assert spark.range(1).select(sanitize_text(corrupt)).first()[0] == "a�b"


def test_cli_runs_job_and_writes_output(spark, sample_dir, tmp_path):
    arguments = ["benchmark_contamination", sample_dir, "--output-dir", str(tmp_path)]
    assert main(arguments, JOBS, size_shuffles_for_corpus) == 0
    assert (
        Store(spark, tmp_path)
        .read("benchmark_contamination")
        .filter("contaminated")
        .count()
        > 0
    )
