"""Workflows persist report output, validate it before publishing and recover from interruptions."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tallycart import Store
from tallycart.catalog import get_reference_sql
from tallycart.errors import SchemaMismatchError, TotalsMismatchError
from tallycart.plans import customers, revenue
from tallycart.sources.schemas import CORE_TABLES
from tallycart.workflows import (
    core_reports,
    dashboard,
    handover,
    reconciliation,
    reports,
)
from tallycart.workflows.end_to_end import run_csv_to_dashboard
from tallycart.workflows.reports import CORE_REPORTS, DASHBOARD_DATASETS
from tests import plain_import, shops
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    read_rows_in_file_order,
    query,
    collect_rows,
    write_shop,
)


def build_expected_description(data_dir, stored_reports):
    expected_rows = []
    for report in stored_reports:
        amounts = query(
            data_dir,
            f"SELECT {report.revenue_column} FROM ({get_reference_sql(report.name)})",
        )
        decimals = [Decimal(str(amount)) for (amount,) in amounts if amount is not None]
        expected_rows.append(
            (report.stored_as, len(amounts), float(sum(decimals)) if decimals else None)
        )
    return expected_rows


def assert_stored_reports_match_sql(store, stored_reports, data_dir):
    assert store.tables == sorted(report.stored_as for report in stored_reports)
    for report in stored_reports:
        assert_same_rows(
            collect_rows(store.read(report.stored_as)),
            query(data_dir, get_reference_sql(report.name)),
        )


@pytest.mark.parametrize("data", ["messy_dir", "empty_dir"])
def test_export_writes_sorted_datasets_and_returns_summary(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    result = dashboard.run_export_csv_datasets(spark, data_dir, tmp_path)
    assert collect_rows(result) == build_expected_description(
        data_dir, DASHBOARD_DATASETS
    )
    for report in DASHBOARD_DATASETS:
        exported = read_rows_in_file_order(
            Store(spark, tmp_path).read(report.stored_as)
        )
        assert_matches_sql(exported, report.name, data_dir)


def test_schema_mismatch_writes_no_output(spark, tmp_path):
    for table in CORE_TABLES.keys() - {"marketing"}:
        add_file(tmp_path / "in", table, [])
    spark.range(1).write.parquet(f"{tmp_path}/in/shop_marketing.parquet")
    with pytest.raises(SchemaMismatchError, match="marketing.budget is missing"):
        core_reports.run_core_reports(spark, f"{tmp_path}/in", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_export_is_not_published_on_control_total_mismatch(
    spark, worked_dir, tmp_path, monkeypatch
):
    truncated_report = replace(
        reports.BY_MONTH,
        compute=lambda orders: revenue.monthly_revenue(orders).limit(6),
    )
    monkeypatch.setattr(dashboard, "DASHBOARD_DATASETS", (truncated_report,))
    with pytest.raises(
        TotalsMismatchError, match="total_net_revenue is 460.0, expected 480.0"
    ):
        dashboard.run_export_csv_datasets(spark, worked_dir, tmp_path)
    assert Store(spark, tmp_path).tables == []


def test_release_uses_stable_paths_applies_options_and_rejects_incomplete_load(
    spark, worked_dir, tmp_path
):
    expected = {"total_orders": 12, "total_net_revenue": 480}
    out_dir = tmp_path / "out"
    options = {
        "start": date(2024, 7, 1),
        "variants": ["B", "C"],
        "new_days": 999,
        "threshold": 30,
    }
    run_release = partial(
        dashboard.run_dashboard_release, spark, output_dir=out_dir, expected=expected
    )
    manifest = run_release(worked_dir, **options).collect()
    assert {row.path for row in manifest} == set(map(str, out_dir.glob("datasets/*")))
    assert len(manifest) == 8 and manifest[-1][:3] == (
        "revenue_by_region_year",
        5,
        440.01,
    )

    def read_report(report):
        return sorted(
            row[:2]
            for row in collect_rows(Store(spark, out_dir).read(report.stored_as))
        )

    assert read_report(reports.BY_VARIANT_AND_TYPE) == [
        ("B", "New"),
        ("B", "Repeat"),
        ("C", "New"),
    ]
    assert read_report(reports.BY_DISCOUNT)[0] == ("High Discount (>30%)", 1)

    paths_before = sorted(out_dir.rglob("*"))
    incomplete_dir = write_shop(
        tmp_path / "in", orders=shops.WORKED_EXAMPLE["orders"][1:]
    )
    with pytest.raises(TotalsMismatchError) as exc_info:
        run_release(incomplete_dir)
    assert exc_info.value.problems == [
        "total_orders is 11, expected 12",
        "total_net_revenue is 380.0, expected 480",
    ]
    assert sorted(out_dir.rglob("*")) == paths_before


def test_end_to_end_run_does_not_publish_incomplete_import(spark, empty_dir, tmp_path):
    with pytest.raises(TotalsMismatchError, match="total_months is 0, expected 36"):
        run_csv_to_dashboard(spark, empty_dir, tmp_path, expected={"total_months": 36})
    assert [path.name for path in tmp_path.iterdir()] == ["tables"]


def test_source_csv_is_not_published_on_round_trip_mismatch(
    spark, worked_dir, tmp_path, monkeypatch
):
    original = handover.typed_rows
    monkeypatch.setattr(
        handover, "typed_rows", lambda *args: original(*args).replace("Toys", "Toy")
    )
    with pytest.raises(
        TotalsMismatchError, match="^products does not load as it was written$"
    ):
        handover.run_source_csv_round_trip(spark, worked_dir, tmp_path)
    assert not (tmp_path / "datasets").exists()


def test_reconciliation_fails_when_reports_lose_revenue(spark, worked_dir, monkeypatch):
    original_monthly_totals = revenue.monthly_totals
    original_buyers = customers.buyers
    monkeypatch.setattr(
        revenue,
        "monthly_totals",
        lambda orders: original_monthly_totals(orders.filter("order_id > 101")),
    )
    monkeypatch.setattr(
        customers,
        "buyers",
        lambda *tables: original_buyers(*tables).filter("customer_id > 1"),
    )
    with pytest.raises(TotalsMismatchError) as exc_info:
        reconciliation.run_report_reconciliation(spark, worked_dir)
    revenue_error, customer_error = exc_info.value.problems
    assert revenue_error == "monthly_revenue differs from its source by -100.0"
    assert customer_error.startswith("the reports on known customers disagree")


def test_every_order_is_stored_once_and_unchanged(
    spark, messy_dir, worked_dir, tmp_path
):
    core_reports.run_validated_orders_publish(spark, worked_dir, tmp_path)
    core_reports.run_validated_orders_publish(spark, messy_dir, tmp_path)
    store = Store(spark, tmp_path)
    stored_rows = [
        row
        for table in store.tables
        for row in collect_rows(store.read(table).drop("copies", "reason"))
    ]
    assert_same_rows(
        stored_rows, query(messy_dir, "SELECT DISTINCT * FROM shop_orders")
    )


def assert_end_to_end_outputs(spark, data_dir, work_dir):
    tables, _ = plain_import.run(query(data_dir, "FROM shop_csv_lines"))
    imported_dir = write_shop(
        work_dir / "imported",
        **{t: [r[2:] for r in rows] for t, rows in tables.items()},
    )
    result = run_csv_to_dashboard(spark, data_dir, work_dir / "out")
    assert collect_rows(result) == build_expected_description(
        imported_dir, CORE_REPORTS + DASHBOARD_DATASETS
    )
    assert_stored_reports_match_sql(
        Store(spark, work_dir / "out/reports"), CORE_REPORTS, imported_dir
    )
    assert_stored_reports_match_sql(
        Store(spark, work_dir / "out/dashboard"), DASHBOARD_DATASETS, imported_dir
    )
