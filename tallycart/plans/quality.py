"""Data quality checks on the source tables: duplicates, nulls, orphaned keys and invalid values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_if,
    desc,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from tallycart.functions.money import as_double, zero_if_null, sum_or_zero
from tallycart.functions.rules import (
    days_since_signup,
    discount_out_of_range,
    period_mismatch,
)
from tallycart.operators.distinct import count_ids
from tallycart.plans.frames import deduplicate_lines, with_customer
from tallycart.sources.shop import Shop, open_shop

# Categorical columns that reports group by.
LABEL_COLUMNS = {
    "customers": ("region", "acquisition_channel"),
    "orders": ("ab_variant", "device", "channel"),
    "products": ("category",),
    "marketing": ("channel",),
}


def _build_audit_report(
    df: DataFrame,
    totals: Mapping[str, Column],
    failures: Mapping[tuple[str, str], Column],
) -> DataFrame:
    """Build one audit row per table and check, aggregating in a single pass over ``df``."""
    checks = [
        struct(
            lit(f"shop_{table}").alias("table_name"),
            lit(check).alias("check_name"),
            totals[table].alias("total_rows"),
            failed_count.alias("failed_rows"),
        )
        for (table, check), failed_count in failures.items()
    ]
    return df.agg(array(*checks).alias("checks")).select(inline("checks"))


def _audit_rows(df: DataFrame, table: str, **checks: Column) -> DataFrame:
    return _build_audit_report(
        df, {table: count("*")}, {(table, name): n for name, n in checks.items()}
    )


def _count_nulls(column: str) -> Column:
    return count_if(isnull(column))


def _audit_rows_and_duplicates(
    df: DataFrame, table: str, **checks: Column
) -> DataFrame:
    """Audit rows as ``_audit_rows`` does, and count duplicate ids in the same pass.

    The first row for each id is not counted as a duplicate.
    """
    counts = count_ids(df, df.columns[0], rows_seen=count("*"), **checks)
    total = sum_or_zero("rows_seen")
    failures = {(table, name): sum_or_zero(name) for name in checks}
    return _build_audit_report(
        counts,
        {table: total},
        {(table, "repeated_id"): total - F.sum("ids"), **failures},
    )


def _audit_order_ids(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Count duplicate orders, orders without lines and orphaned lines from per-order row counts."""
    per_order = (
        orders.selectExpr("order_id", "1 AS orders", "0 AS lines")
        .union(order_items.selectExpr("order_id", "0 AS orders", "1 AS lines"))
        .groupBy("order_id")
        .agg(F.sum("orders").alias("orders"), F.sum("lines").alias("lines"))
    )
    order_rows = col("orders")
    line_rows = col("lines")
    return _build_audit_report(
        per_order,
        {"orders": sum_or_zero(order_rows), "order_items": sum_or_zero(line_rows)},
        {
            ("orders", "repeated_id"): sum_or_zero(
                when(order_rows > 0, order_rows - 1)
            ),
            ("orders", "no_lines"): sum_or_zero(when(line_rows == 0, order_rows)),
            ("order_items", "unknown_order"): sum_or_zero(
                when(order_rows == 0, line_rows)
            ),
        },
    )


def _audit_product_ids(order_items: DataFrame, products: DataFrame) -> DataFrame:
    catalogue = products.select("product_id", lit(True).alias("known"))
    per_product = (
        order_items.groupBy("product_id").count().join(catalogue, "product_id", "left")
    )
    unmatched_count = sum_or_zero(when(isnull("known"), col("count")))
    return _build_audit_report(
        per_product,
        {"order_items": sum_or_zero("count")},
        {("order_items", "unknown_product"): unmatched_count},
    )


def source_integrity_audit(shop: Shop) -> DataFrame:
    """Run twenty checks on the five raw tables, with ``failed_rows`` and ``total_rows`` for each.

    ``missing_*`` checks count nulls but not empty strings. ``unknown_*`` checks count foreign keys
    that are null or absent from the referenced table.
    """
    match_flag = lit(True).alias("known")
    audits = [
        _audit_rows(
            with_customer(
                shop.orders, shop.customers, match_flag, "signup_date", how="left"
            ),
            "orders",
            unknown_customer=_count_nulls("known"),
            missing_date=_count_nulls("order_date"),
            missing_amount=_count_nulls("net_amount"),
            period_mismatch=count_if(period_mismatch()),
            discount_range=count_if(discount_out_of_range()),
            return_flag=count("*") - count_if(col("is_returned").isin(0, 1)),
            before_signup=count_if(days_since_signup() < 0),
        ),
        _audit_order_ids(shop.orders, shop.order_items),
        _audit_product_ids(shop.order_items, shop.products),
        _audit_rows_and_duplicates(
            shop.order_items, "order_items", missing_amount=_count_nulls("line_total")
        ),
        _audit_rows(
            shop.customers,
            "customers",
            missing_region=_count_nulls("region"),
            missing_channel=_count_nulls("acquisition_channel"),
            missing_date=_count_nulls("signup_date"),
        ),
        _audit_rows(
            shop.products,
            "products",
            missing_category=_count_nulls("category"),
            missing_margin=_count_nulls("margin_pct"),
        ),
        _audit_rows_and_duplicates(
            shop.marketing, "marketing", missing_budget=_count_nulls("budget")
        ),
    ]
    return reduce(DataFrame.union, audits)


def order_line_reconciliation(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders that do not reconcile with their lines, each with its first failed check.

    Orders and lines are deduplicated. The differences sum to total net revenue minus total line
    revenue.
    """
    order_amounts = orders.groupBy("order_id").agg(
        F.max("net_amount").alias("net_amount"), count("*").alias("order_rows")
    )
    line_totals = (
        deduplicate_lines(order_items, "order_id", "line_total")
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            F.sum("line_total").alias("line_sum"),
            _count_nulls("line_total").alias("unpriced_lines"),
        )
    )
    difference = zero_if_null("net_amount") - zero_if_null("line_sum")
    failure_reason = (
        when(isnull("order_rows"), "no_order")
        .when(isnull("lines"), "no_lines")
        .when(isnull("net_amount") | (col("unpriced_lines") > 0), "missing_amount")
        .when(difference != 0, "amount_mismatch")
    )
    return (
        order_amounts.join(line_totals, "order_id", "full")
        .select(
            "order_id",
            failure_reason.alias("problem"),
            "net_amount",
            zero_if_null("lines").alias("line_count"),
            as_double("line_sum").alias("lines_total"),
            as_double(difference).alias("difference"),
        )
        .filter(isnotnull("problem"))
    )


def label_spelling_variants(shop: Shop) -> DataFrame:
    """Return each spelling variant with its raw row count and the label's most common spelling.

    Reports compare strings exactly, so each variant forms a separate group in them. Spellings are
    treated as one label if they differ only in case, leading or trailing spaces, or Unicode form.
    """
    spellings = reduce(
        DataFrame.union,
        (
            getattr(shop, table).unpivot(
                [lit(f"shop_{table}").alias("table_name")],
                columns,
                "column_name",
                "spelling",
            )
            for table, columns in LABEL_COLUMNS.items()
        ),
    )
    normalized_label = collate(trim("spelling"), "UNICODE_CI")
    # Each window partition holds only the distinct spellings of one label.
    frequency_window = Window.partitionBy(
        "table_name", "column_name", normalized_label
    ).orderBy(desc("total_rows"), "spelling")
    return (
        spellings.filter(isnotnull("spelling"))
        .groupBy("table_name", "column_name", "spelling")
        .agg(count("*").alias("total_rows"))
        .withColumn("usual_spelling", first("spelling").over(frequency_window))
        .filter(col("spelling") != col("usual_spelling"))
    )


def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate orders, adding a row count (``copies``) and the first failure ``reason``."""
    failure_reason = (
        when(isnull("order_date"), "missing_date")
        .when(isnull("net_amount"), "missing_amount")
        .when(isnull("known"), "unknown_customer")
        .when(period_mismatch(), "period_mismatch")
        .when(discount_out_of_range(), "discount_range")
    )
    return (
        with_customer(orders, customers, lit(True).alias("known"), how="left")
        .groupBy(*orders.columns, failure_reason.alias("reason"))
        .agg(count("*").alias("copies"))
    )


def run_source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids, orphaned keys, nulls and invalid values in the source tables."""
    return source_integrity_audit(open_shop(spark, data_dir))


def run_order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that make category revenue differ from net revenue."""
    shop = open_shop(spark, data_dir)
    return order_line_reconciliation(shop.orders, shop.order_items)


def run_label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants that split a region, channel, device or category in the reports."""
    return label_spelling_variants(open_shop(spark, data_dir))
