"""Test that the CSV round trip detects any data change and scans its rows only a few times."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallycart.errors import TotalsMismatchError
from tallycart.sources.csv_files import read_numbered_lines
from tallycart.workflows import csv_import, handover
from tests.shops import order
from tests.support import assert_matches_sql, collect_rows, count_input_rows, write_shop


def test_round_trip_does_not_scan_table_once_per_column(spark, tmp_path):
    orders = [order(n, n % 7, "2024-01-01", n) for n in range(1000)]
    data_dir = write_shop(tmp_path, orders=orders)
    rows_read = count_input_rows(
        spark, lambda: handover.run_source_csv_round_trip(spark, data_dir).collect()
    )
    # Six scans to write, load and verify the table, plus three to profile its eleven columns.
    assert rows_read // len(orders) == 9


def test_multiline_record_does_not_trigger_rescans_of_other_files(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("1,a\n" * 1000)
    (tmp_path / "quoted.csv").write_text('1,"a\nb"\n')
    assert (
        1000
        < count_input_rows(spark, lambda: read_numbered_lines(spark, str(tmp_path)))
        < 3000
    )


def test_only_first_lines_are_parsed_as_headers(spark, tmp_path, monkeypatch):
    def split_header_or_raise(line, original_fn=csv_import.raw_fields):
        return original_fn(
            when(line.startswith("1"), raise_error("a data line")).otherwise(line)
        )

    monkeypatch.setattr(csv_import, "raw_fields", split_header_or_raise)
    (tmp_path / "order_items").mkdir()
    (tmp_path / "order_items/a.csv").write_text(
        "order_id,item_id,product_id,line_total\n1,2,3,4\n"
    )
    layouts_df = csv_import.file_layouts(read_numbered_lines(spark, str(tmp_path)))
    assert collect_rows(layouts_df) == [("order_items/a.csv", 4, [1, 0, 2, 3])]


def test_profile_handles_nulls_duplicates_boundary_values_and_empty_tables(
    spark, tmp_path
):
    # Synthetic values at their data type limits, and strings that are hard to serialize as CSV.
    max_amount = "9999999999999999.99"
    amounts = [
        None,
        0,
        "0.01",
        "-0.01",
        "0.64",
        max_amount,
        f"-{max_amount}",
        "9999999999999999.98",
    ]
    dates = [None, "1969-12-31", "1970-01-01", "9999-12-31"]
    strings = [None, "", " ", "a", "A", "a\nb", '"', "🌿"]
    ids = [None, 0, -1, 63, 64, 2**63 - 1, -(2**63), 0]
    orders = [
        order(n, ids[n], dates[n % 4], amounts[n], device=strings[n]) for n in range(8)
    ]
    data_dir = write_shop(
        tmp_path,
        customers=[(1, "a\nb")],
        orders=orders * 2,
        order_items=[(1,)],
        products=[(1,)],
    )
    profile_df = handover.run_source_csv_round_trip(spark, data_dir)
    assert_matches_sql(profile_df, "source_csv_round_trip", data_dir)


def test_detects_value_moved_to_null_column(spark, tmp_path, monkeypatch):
    def swap_columns(parsed, table, original_fn=handover.typed_rows):
        swapped_columns = {"device": col("channel"), "channel": col("device")}
        return original_fn(parsed, table).withColumns(
            swapped_columns if table == "orders" else {}
        )

    monkeypatch.setattr(handover, "typed_rows", swap_columns)
    data_dir = write_shop(
        tmp_path, orders=[order(1, 1, "2024-01-01", 5, device="phone")]
    )
    with pytest.raises(
        TotalsMismatchError, match="^orders does not load as it was written$"
    ):
        handover.run_source_csv_round_trip(spark, data_dir)
