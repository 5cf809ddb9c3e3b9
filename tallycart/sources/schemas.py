"""Source table schemas. The first column of each table is its ID."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
DAY = DateType()
NUMBER = IntegerType()
MONEY = DecimalType(18, 2)
PERCENT = DecimalType(5, 2)
INSTANT = TimestampType()


def _table(**columns) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMERS = _table(
    customer_id=ID, region=TEXT, acquisition_channel=TEXT, signup_date=DAY
)
ORDERS = _table(
    order_id=ID,
    customer_id=ID,
    order_date=DAY,
    order_year=NUMBER,
    order_month=NUMBER,
    net_amount=MONEY,
    discount_pct=PERCENT,
    is_returned=NUMBER,
    ab_variant=TEXT,
    device=TEXT,
    channel=TEXT,
)
ORDER_ITEMS = _table(item_id=ID, order_id=ID, product_id=ID, line_total=MONEY)
PRODUCTS = _table(product_id=ID, category=TEXT, margin_pct=PERCENT, product_name=TEXT)
MARKETING = _table(
    campaign_id=ID, channel=TEXT, budget=MONEY, attributed_revenue=MONEY, start_date=DAY
)
ORDER_FEED = StructType(
    _table(change_id=ID, op=TEXT, changed_at=INSTANT, received_at=INSTANT).fields
    + ORDERS.fields
)
CSV_LINES = _table(file_name=TEXT, line_no=LongType(), line_text=TEXT)

# The five tables read by the reports and populated by the CSV import.
CORE_TABLES = {
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "marketing": MARKETING,
}
TABLES = {**CORE_TABLES, "order_feed": ORDER_FEED, "csv_lines": CSV_LINES}

# Some loaders truncate column names to 16 characters. Maps each full name to its truncated form.
TRUNCATED_COLUMN_NAMES = {
    "acquisition_channel": "acquisition_chan",
    "attributed_revenue": "attributed_reven",
}


def get_column_aliases(column: str) -> list[str]:
    """Return the column's full name, followed by its truncated name if it has one."""
    return (
        [column, TRUNCATED_COLUMN_NAMES[column]]
        if column in TRUNCATED_COLUMN_NAMES
        else [column]
    )
