"""Test that the CLI exposes every job and forwards its options."""

import pytest

from tallycart import Store
from tallycart.catalog import discover_jobs
from tallycart.cli import main
from tallycart.session import configure_shuffle_partitions


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_prints_and_writes_report(spark, worked_dir, tmp_path, capsys):
    assert (
        main(
            [
                "top_customers_by_spend",
                worked_dir,
                "--top",
                "2",
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "total_spend" in capsys.readouterr().out
    assert Store(spark, tmp_path).read("top_customers_by_spend").count() == 2


def test_passes_output_dir_to_job_that_writes_its_own_outputs(
    spark, worked_dir, tmp_path
):
    assert (
        main(
            [
                "ab_test_overall",
                worked_dir,
                "--start",
                "2024-08-01",
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert Store(spark, tmp_path).read("tableau_a5_ab_overall").count() == 1


def test_writes_report_as_csv(spark, worked_dir, tmp_path):
    args = [worked_dir, "--output-dir", str(tmp_path), "--format", "csv"]
    assert main(["revenue_by_region_year", *args]) == 0
    (csv_file,) = tmp_path.glob("datasets/revenue_by_region_year/*.csv")
    assert csv_file.read_text().splitlines()[1] == "North,2022,100.0,1,100.0"


def test_export_accepts_variants_and_expected_totals(spark, worked_dir, tmp_path):
    args = [
        "export_csv_datasets",
        worked_dir,
        "--output-dir",
        str(tmp_path),
        "--show",
        "0",
    ]
    assert main([*args, "--expected", '{"last_month": "2024-12"}']) == 1
    assert (
        main([*args, "--expected", '{"last_month": "2024-09"}', "--variants", '["C"]'])
        == 0
    )
    assert Store(spark, tmp_path).read("tableau_a5_ab_overall").collect() == [
        ("C", 1, 1, 20, 20)
    ]


def test_failed_validation_prints_error_and_exits_nonzero(spark, worked_dir, capsys):
    assert (
        main(
            [
                "monthly_revenue_control_totals",
                worked_dir,
                "--expected",
                '{"total_orders": 13}',
            ]
        )
        == 1
    )
    assert "total_orders is 12, expected 13" in capsys.readouterr().err


def test_missing_table_error_includes_table_name(spark, tmp_path, capsys):
    assert main(["monthly_seasonality", str(tmp_path)]) == 1
    assert "shop_orders.parquet" in capsys.readouterr().err


def test_shuffle_partitions_scale_with_input_unless_set_by_user(spark):
    session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    configure_shuffle_partitions(session, 2**40)
    assert session.conf.get(config_key) == "8"
    session.conf.unset(config_key)
    configure_shuffle_partitions(session, 2**40)
    assert session.conf.get(config_key) == "16384"
