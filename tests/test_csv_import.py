"""Test that the CSV import matches a strict reference parser and accounts for all other lines."""

import random

import pytest

from tallycart import Store
from tallycart.sources.schemas import ORDERS
from tallycart.workflows import csv_import
from tests import plain_import
from tests.support import add_file, assert_same_rows, query, collect_rows, write_shop

# Synthetic field values, most of them deliberately malformed.
EDGE_CASE_FIELDS = [
    *("", '""', " ", "7", "-7", "+7", "007", " 7 ", '"7"', '" 7 "', ' "7"', '"7" '),
    *("7\t", "7\n", "\N{ARABIC-INDIC DIGIT SEVEN}"),
    *(
        "1e2",
        "1.5",
        "1.50",
        "1.505",
        "-0.00",
        ".5",
        "5.",
        "-",
        "999.99",
        "1000",
        "0" * 60 + "1",
    ),
    *(
        "2147483647",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "9" * 50,
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
        "0001-01-01",
        "2024-01-01T00:00",
    ),
    *(
        '"a,b"',
        '"a""b"',
        '""""',
        'a"b',
        '"open',
        '"""7"""',
        '"two\nlines"',
        "Café 🌿",
        "\ufeff7",
    ),
]


def to_numbered_lines(files):
    return [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def assert_import_matches_reference(spark, data_dir, output_dir):
    expected_tables, expected_summary = plain_import.run(
        query(data_dir, "FROM shop_csv_lines")
    )
    assert_same_rows(
        collect_rows(csv_import.run_import_csv_tables(spark, data_dir, output_dir)),
        expected_summary,
    )
    for table, rows in expected_tables.items():
        assert_same_rows(collect_rows(Store(spark, output_dir).read(table)), rows)


@pytest.mark.parametrize("data", ["sample_dir", "blank_dir", "empty_dir"])
def test_import_matches_reference_parser(spark, request, tmp_path, data):
    assert_import_matches_reference(spark, request.getfixturevalue(data), tmp_path)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_fields_match_reference_parser(spark, tmp_path):
    rng, num_columns = random.Random(2), len(ORDERS)
    lines = [",".join(ORDERS.names)]
    lines += [
        ",".join(["1"] + [field] * (num_columns - 1)) for field in EDGE_CASE_FIELDS
    ]
    lines += [field + "," * (num_columns - 1) for field in EDGE_CASE_FIELDS]
    lines += [
        ",".join(["2", *rng.choices(EDGE_CASE_FIELDS, k=num_columns - 1)])
        for _ in range(200)
    ]
    lines += [
        "3" + "," * (num_columns - 1) + '"' + 'x"",' * 50_000 + '"',
        "4" + ',"x"' * 50_000,
    ]
    data_dir = write_shop(
        tmp_path / "in", csv_lines=to_numbered_lines({"orders/odd.csv": lines})
    )
    assert_import_matches_reference(spark, data_dir, tmp_path / "out")


def test_rejected_lines_include_location_and_reason(spark, tmp_path):
    header = "item_id,order_id,product_id,line_total"
    # Synthetic files, deliberately malformed.
    files = {
        "order_items/good.csv": [
            '\ufeff"line_total",note,item_id,order_id,product_id,note',
            "1.5,,1,2,3,",
        ],
        "order_items/lines.csv": [header, "", None, header, "1,2,3", '1,2,3,"4', " "],
        "order_items/twice.csv": [header + ",item_id", "1,2,3,4,1"],
        "order_items/short.csv": ["item_id,order_id", "1,2"],
        "order_items/headless.csv": [None, "1,2,3,4"],
        "customers/both.csv": [
            "customer_id,region,acquisition_chan,acquisition_channel,signup_date",
            "1,,,,",
        ],
        "refunds/other.csv": [header, "1,2,3,4"],
        "order_items": [header, "1,2,3,4"],
    }
    data_dir = write_shop(tmp_path / "in", csv_lines=to_numbered_lines(files))
    assert_import_matches_reference(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        collect_rows(Store(spark, tmp_path / "out").read(csv_import.REJECTED_LINES)),
        [
            ("order_items/lines.csv", 4, header, "unreadable_id"),
            ("order_items/lines.csv", 5, "1,2,3", "wrong_field_count"),
            ("order_items/lines.csv", 6, '1,2,3,"4', "invalid_csv"),
            ("order_items/lines.csv", 7, " ", "wrong_field_count"),
            ("order_items/twice.csv", 2, "1,2,3,4,1", "unusable_header"),
            ("order_items/short.csv", 2, "1,2", "unusable_header"),
            ("order_items/headless.csv", 2, "1,2,3,4", "unusable_header"),
            ("customers/both.csv", 2, "1,,,,", "unusable_header"),
            ("refunds/other.csv", 2, "1,2,3,4", "unknown_table"),
            ("order_items", 2, "1,2,3,4", "unknown_table"),
        ],
    )


def test_imports_individual_tables(spark, sample_dir):
    expected_tables, _ = plain_import.run(query(sample_dir, "FROM shop_csv_lines"))
    assert_same_rows(
        collect_rows(csv_import.run_import_csv_orders(spark, sample_dir)),
        expected_tables["orders"],
    )
    customers_df = csv_import.run_import_csv_table(spark, sample_dir)
    assert "acquisition_channel" in customers_df.columns
    assert_same_rows(collect_rows(customers_df), expected_tables["customers"])


def test_import_is_idempotent_across_failures_and_reruns(
    spark, tmp_path, stop_at_commit
):
    def make_product_lines(file_name, product_id):
        return to_numbered_lines(
            {
                file_name: [
                    "product_id,category,margin_pct,product_name",
                    f"{product_id},,,",
                ]
            }
        )

    def import_and_read_state():
        csv_import.run_import_csv_tables(spark, data_dir, tmp_path / "out")
        store = Store(spark, tmp_path / "out")
        return store.version, sorted(
            row.product_id for row in store.read("products").collect()
        )

    data_dir = write_shop(
        tmp_path / "in", csv_lines=make_product_lines("products/a.csv", 1)
    )
    assert import_and_read_state() == (1, [1])
    add_file(data_dir, "csv_lines", make_product_lines("products/b.csv", 2))
    with stop_at_commit(1):
        import_and_read_state()
    assert import_and_read_state() == (2, [1, 2])
    assert import_and_read_state() == (2, [1, 2])


def test_raw_file_import_matches_reference_parser(spark, sample_dir, tmp_path):
    lines = query(sample_dir, "FROM shop_csv_lines ORDER BY file_name, line_no")
    for name in {line[0] for line in lines}:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(
            "".join(f"{text}\n" for file, _, text in lines if file == name).encode()
        )
    orders_df = csv_import.run_import_csv_orders(spark, str(tmp_path), raw_files=True)
    assert_same_rows(collect_rows(orders_df), plain_import.run(lines)[0]["orders"])
