"""Revenue, margin and returns by product category. Revenue is computed from the order lines."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    isnull,
    row_number,
    when,
)

from tallycart.functions.money import (
    as_double,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
    sum_or_zero,
)
from tallycart.functions.rules import is_returned
from tallycart.operators.joins import join_null_safe, lookup, summarise_by_key
from tallycart.operators.ranking import sort_with_salt
from tallycart.plans.frames import (
    deduplicate_by_order_id,
    sold_lines,
    deduplicate_sold_lines,
    with_customer,
    summarise_per_order,
)
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop
from tallycart.sources.store import publish

# Category dashboard filters. Their bits in the cube's ``rolled_up`` mask are 16, 8, 4, 2 and 1.
DIMENSIONS = ("order_year", "order_month", "region", "sales_channel", "device")

# The dashboard's default view: the last quarter's own-channel sales by region and device.
DEFAULT_BREAKDOWN = ("region", "device")
DEFAULT_FILTERS = {
    "order_year": (2024,),
    "order_month": (10, 11, 12),
    "sales_channel": ("web", "app"),
}

TOP_PRODUCTS = 10

LINE_COLUMNS = (
    "item_id",
    "order_id",
    "customer_id",
    "order_date",
    "order_year",
    "order_month",
    "region",
    "device",
    "sales_channel",
    "category",
    "line_total",
    "margin_pct",
    "is_returned",
)

# Input columns of ``category_measures``. Within a category, all are additive across orders.
CATEGORY_TOTALS = (
    "revenue",
    "margin_sum",
    "margins",
    "total_orders",
    "returned_orders",
)


def category_measures() -> dict[str, Column]:
    """Return the report measures. Margin is a mean over sold lines, not weighted by revenue."""
    return {
        "total_revenue": as_double("revenue"),
        "average_margin_pct": rounded_ratio("margin_sum", "margins"),
        "return_rate_pct": rounded_percent("returned_orders", "total_orders"),
    }


def _category_totals(
    order_items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    by: Sequence[str] = (),
    orders_from: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``CATEGORY_TOTALS`` per category and ``by`` order columns, without deduplicating.

    Each line row counts once for every matching order row. Duplicate orders are pre-aggregated into
    a weight to avoid join fan-out. If ``orders`` is expensive to compute, pass its source table as
    ``orders_from``.
    """

    def compute_order_weights(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id", *by).agg(
            count("*").alias("copies"), bool_or(is_returned()).alias("returned")
        )

    def aggregate_lines(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id", *by, "category", "copies", "returned").agg(
            F.sum("line_total").alias("revenue"),
            F.sum("margin_pct").alias("margin_sum"),
            count("margin_pct").alias("margins"),
        )

    weighted_orders = summarise_by_key(
        orders, "order_id", compute_order_weights, keys_from=orders_from
    )
    lines = sold_lines(order_items, products, weighted_orders, "category", "margin_pct")
    per_order = summarise_per_order(lines, order_items, aggregate_lines)
    weighted_columns = ("revenue", "margin_sum", "margins")
    return per_order.groupBy(*by, "category").agg(
        *(F.sum(col(name) * col("copies")).alias(name) for name in weighted_columns),
        count("*").alias("total_orders"),
        count_if("returned").alias("returned_orders"),
    )


def _with_dimensions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return with_customer(orders, customers, "region").withColumnRenamed(
        "channel", "sales_channel"
    )


def category_performance(
    order_items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute revenue, mean margin and order return rate per category, without deduplicating.

    A returned order counts against every category in it, and its revenue is not subtracted.
    """
    return (
        _category_totals(order_items, products, orders)
        .withColumns(category_measures())
        .drop(*CATEGORY_TOTALS)
        .orderBy(desc("total_revenue"), "category")
    )


def category_performance_slice(
    order_items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = (),
    filters: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Compute ``category_performance`` for known customers, filtered and grouped on ``DIMENSIONS``.

    ``filters`` maps each dimension to its allowed values; include ``None`` to keep nulls.
    """
    filters = filters or {}
    if unknown := sorted({*by, *filters} - set(DIMENSIONS)):
        raise ValueError(f"not among {', '.join(DIMENSIONS)}: {', '.join(unknown)}")
    filtered_orders = _apply_filters(
        orders.withColumnRenamed("channel", "sales_channel"), filters
    )
    enriched_orders = _with_dimensions(
        filtered_orders, _apply_filters(customers, filters)
    )
    return (
        _category_totals(
            order_items, products, enriched_orders, by, orders_from=filtered_orders
        )
        .withColumns(category_measures())
        .drop(*CATEGORY_TOTALS)
    )


def _apply_filters(df: DataFrame, filters: Mapping[str, Collection]) -> DataFrame:
    """Apply the filters on columns present in ``df``, to allow predicate pushdown to its scan."""
    for name in sorted(filters.keys() & set(df.columns)):
        values = (
            [filters[name]]
            if isinstance(filters[name], str | int)
            else list(filters[name])
        )
        predicates = [col(name).isin([value for value in values if value is not None])]
        if None in values:
            predicates.append(isnull(name))
        df = df.filter(reduce(or_, predicates))
    return df


def category_dashboard_cube(
    order_items: DataFrame, products: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute category performance for all 32 grouping sets of ``DIMENSIONS``.

    An order has one value per dimension, so distinct order counts are additive across dimensions,
    but not across categories. Lines are aggregated once at the finest grain, then rolled up.
    """
    enriched_orders = _with_dimensions(orders, customers)
    totals = _category_totals(
        order_items, products, enriched_orders, DIMENSIONS, orders_from=orders
    )
    grouping_sets = [
        ["category", *(name for bit, name in enumerate(DIMENSIONS) if mask >> bit & 1)]
        for mask in range(2 ** len(DIMENSIONS))
    ]
    return (
        totals.groupingSets(grouping_sets, "category", *DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in CATEGORY_TOTALS),
        )
        .withColumns(category_measures())
        .select(
            "rolled_up",
            *DIMENSIONS,
            "category",
            "total_revenue",
            "average_margin_pct",
            "total_orders",
            "return_rate_pct",
        )
    )


def enrich_unique_order_lines(
    order_items: DataFrame, products: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build unsorted ``order_line_dataset`` rows from lines that are already deduplicated."""
    enriched_orders = _with_dimensions(orders, customers)
    enriched_orders = enriched_orders.select(
        [name for name in enriched_orders.columns if name in LINE_COLUMNS]
    ).distinct()
    lines = order_items
    product_details = products.select("product_id", "category", "margin_pct")
    for dimension, join_key in (
        (product_details, "product_id"),
        (enriched_orders, "order_id"),
    ):
        lines = lookup(
            lines, dimension, join_key, spread_by=["item_id"], keys_from=order_items
        )
    return lines.select(*LINE_COLUMNS)


def order_line_dataset(
    order_items: DataFrame, products: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each line row to every matching order row, sorted by order date and line id.

    The result includes product and customer attributes for dashboard filtering.
    Lines with no matching product, order or customer are dropped.
    """
    enriched_orders = _with_dimensions(orders, customers)
    lines = sold_lines(
        order_items,
        products,
        enriched_orders,
        "category",
        "margin_pct",
        copies_from=orders,
    )
    return sort_with_salt(lines.select(*LINE_COLUMNS), "order_date", "item_id")


def category_profit_after_returns(
    order_items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute deduplicated revenue and profit net of returns per category and stored order year."""
    priced_items = order_items.filter(isnotnull("line_total"))
    return_flags = orders.select(
        "order_id", "order_year", is_returned().alias("returned")
    )
    return_flags = deduplicate_by_order_id(return_flags, orders)
    lines = sold_lines(priced_items, products, return_flags, "category", "margin_pct")
    lines = deduplicate_sold_lines(
        lines,
        priced_items,
        "order_year",
        "returned",
        "category",
        "margin_pct",
        "line_total",
    )
    retained_revenue = when(~col("returned"), col("line_total"))
    profit_cents = sum_or_zero(retained_revenue * col("margin_pct"))
    retained_revenue_with_margin = F.sum(
        when(isnotnull("margin_pct"), retained_revenue)
    )
    return lines.groupBy("category", "order_year").agg(
        as_double(F.sum("line_total")).alias("total_revenue"),
        as_double(F.sum("line_total") - sum_or_zero(retained_revenue)).alias(
            "returned_revenue"
        ),
        as_double(sum_or_zero(retained_revenue)).alias("kept_revenue"),
        as_double(profit_cents / 100).alias("gross_profit"),
        ratio(profit_cents, retained_revenue_with_margin).alias("weighted_margin_pct"),
    )


def top_products_per_category(
    order_items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    top: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return each category's top products by deduplicated revenue, with their revenue share."""
    return_flags = orders.select("order_id", is_returned().alias("returned"))
    lines = lookup(
        order_items, deduplicate_by_order_id(return_flags, orders), "order_id"
    )
    sales = materialize(
        deduplicate_sold_lines(
            lines, order_items, "product_id", "returned", "line_total"
        )
        .groupBy("order_id", "product_id", "returned")
        .agg(F.sum("line_total").alias("revenue"))
        .groupBy("product_id")
        .agg(
            sum_or_zero("revenue").alias("revenue"),
            count("*").alias("total_orders"),
            count_if("returned").alias("returned_orders"),
        )
        .join(products.select("product_id", "category"), "product_id")
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a whole category.
    rank_window = Window.partitionBy("category").orderBy(desc("revenue"), "product_id")
    top_products = sales.withColumn(
        "revenue_rank", row_number().over(rank_window)
    ).filter(col("revenue_rank") <= top)
    category_revenue = sales.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    return (
        join_null_safe(top_products, category_revenue, ["category"])
        .join(products.select("product_id", "product_name"), "product_id")
        .select(
            "category",
            "revenue_rank",
            "product_id",
            "product_name",
            as_double("revenue").alias("total_revenue"),
            "total_orders",
            percent("returned_orders", "total_orders").alias("return_rate_pct"),
            percent("revenue", "category_revenue").alias("category_share_pct"),
        )
    )


def run_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, mean margin and return rate for each product category."""
    shop = open_shop(spark, data_dir)
    return category_performance(shop.order_items, shop.products, shop.orders)


def run_category_performance_slice(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = DEFAULT_BREAKDOWN,
    filters: Mapping[str, Collection] = DEFAULT_FILTERS,
) -> DataFrame:
    """Report category performance filtered and grouped on any of the five dashboard dimensions."""
    shop = open_shop(spark, data_dir)
    return category_performance_slice(
        shop.order_items, shop.products, shop.orders, shop.customers, by, filters
    )


def run_category_dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish category performance for every combination of the dashboard's filters."""
    shop = open_shop(spark, data_dir)
    cube = category_dashboard_cube(
        shop.order_items, shop.products, shop.orders, shop.customers
    )
    return publish(cube, "category_dashboard_cube", output_dir)


def run_category_profit_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly revenue and profit per category, net of returns."""
    shop = open_shop(spark, data_dir)
    return category_profit_after_returns(shop.order_items, shop.products, shop.orders)


def run_top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = TOP_PRODUCTS
) -> DataFrame:
    """Report the top products by revenue in each category."""
    shop = open_shop(spark, data_dir)
    return top_products_per_category(shop.order_items, shop.products, shop.orders, top)
