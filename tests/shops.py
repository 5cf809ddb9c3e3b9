"""Small synthetic shop datasets for the tests."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

FEED_START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def order(order_id, customer_id, order_date, amount, **overrides):
    """Build an order row with year and month derived from its date. Unset columns are null."""
    order_date = (
        date.fromisoformat(order_date) if isinstance(order_date, str) else order_date
    )
    period = (
        {"order_year": order_date.year, "order_month": order_date.month}
        if order_date
        else {}
    )
    base_fields = {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": order_date,
    }
    return {**base_fields, "net_amount": amount, **period, **overrides}


def make_change(change_id, op, offset_hours, changed_order, delay_hours=0):
    """Build a change event at ``offset_hours`` after FEED_START, received ``delay_hours`` later."""
    changed_at = FEED_START + timedelta(hours=offset_hours)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay_hours),
    }
    return {"change_id": change_id, "op": op, **timestamps, **changed_order}


# Small enough to calculate the expected core reports by hand.
WORKED_EXAMPLE = {
    "customers": [
        (1, "North", "Search", "2024-04-02"),
        (2, "North", "Social", "2021-12-01"),
        (3, "South", "Search", "2022-01-01"),
        (4, "South", "Email", "2024-07-10"),
        (5, "South", "Social", None),
        (6, "West", "Email", "2023-01-01"),
    ],
    "orders": [
        (101, 2, "2022-03-15", 2022, 3, "100.00", 20, 0, None, "desktop", "web"),
        (102, 3, "2022-03-20", 2022, 3, "0.00", 100, 0, None, "mobile", "app"),
        (103, 3, "2023-03-05", 2023, 3, "60.00", 0, 1, None, "mobile", "app"),
        (104, 2, "2024-05-31", 2024, 5, "50.00", 20, 0, "A", "desktop", "web"),
        (105, 1, "2024-06-01", 2024, 6, "100.01", 10, 1, "A", "mobile", "app"),
        (106, 1, "2024-06-02", 2024, 6, "49.99", "30.02", 0, "B", "mobile", "web"),
        (107, 4, "2024-07-09", 2024, 7, "10.00", None, 0, "B", "tablet", "web"),
        (108, 4, "2024-07-10", 2024, 7, "10.01", None, 0, "B", "tablet", "web"),
        (109, 5, "2024-08-01", 2024, 8, "40.00", 5, 0, "A", "desktop", "web"),
        (110, 99, "2024-08-02", 2024, 8, "39.99", 0, 0, "A", "mobile", "app"),
        (111, 3, "2024-09-01", 2024, 9, "20.00", 5, 0, "C", "desktop", "web"),
        (112, 5, "2024-08-03", 2024, 8, None, 5, 0, "A", "desktop", "web"),
    ],
    "order_items": [
        (1, 101, 1, "60.00"),
        (2, 101, 3, "40.00"),
        (3, 103, 3, "60.00"),
        (4, 105, 1, "50.00"),
        (5, 105, 2, "50.01"),
        (6, 106, 1, "49.99"),
        (7, 110, 3, "39.99"),
        (8, 109, 77, "40.00"),
    ],
    "products": [(1, "Audio", 40), (2, "Audio", 10), (3, "Books", 25), (4, "Toys", 50)],
    "marketing": [
        (1, "Search", 100, 450),
        (2, "Search", 300, 550),
        (3, "Social", 200, 100),
        (4, "Email", 0, 75),
    ],
}

# Rows with matching join keys and nulls in nearly all other nullable columns.
IDS_ONLY_SHOP = {
    "customers": [(1,), (2,)],
    "orders": [(10, 1), (10, 1), (11,), (12, 2, "2024-06-15")],
    "order_items": [(20, 10, 30), (21, 12, 30), (22,)],
    "products": [(30,), (31,)],
    "marketing": [(40,)],
    "order_feed": [make_change(50, "update", 0, {"order_id": 11})],
    "csv_lines": [("orders/blank.csv", 1), ("orders/blank.csv", 2)],
}


def generate_messy_shop(seed, orders=500):
    """Generate shop data with nulls, duplicates, ties, orphan keys and spelling variants.

    The data includes boundary values and is skewed: one customer, one product, one order and
    one group of duplicates each account for a large share of the rows.
    """
    rng = random.Random(seed)
    base_id = 2**40

    def choose_or_null(*values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def random_id(count, hot_key_share=0.0):
        return choose_or_null(
            base_id
            if rng.random() < hot_key_share
            else base_id + rng.randrange(count + 2)
        )

    def random_date():
        start = choose_or_null(
            date(2021, 1, 1), date(2023, 1, 1), date(2024, 1, 1), date(2024, 3, 1)
        )
        boundary_dates = (
            date(2024, 5, 31),
            date(2024, 6, 1),
            date(2024, 6, 30),
            date(2024, 7, 1),
        )
        if rng.random() < 0.1:
            return rng.choice(boundary_dates)
        return start and start + timedelta(days=rng.randrange(330))

    def random_amount():
        cents = rng.randrange(1, 90_000)
        value = choose_or_null(0, -1001, 1000, 1000, 1001, 2500, cents, cents)
        return value and Decimal(value) / 100

    def random_order(order_id):
        row = order(
            order_id,
            random_id(n_customers, hot_key_share=0.3),
            random_date(),
            random_amount(),
            discount_pct=choose_or_null(
                0, 0, 5, 10, 20, 20, "20.01", 30, "33.33", 100, 120, -5
            ),
            is_returned=choose_or_null(0, 0, 0, 0, 1, 1, 2, -1),
            ab_variant=choose_or_null("A", "A", "A", "B", "B", "B", "a", "B ", ""),
            device=choose_or_null("mobile", "desktop", "desktop ", ""),
            channel=choose_or_null("web", "web", "app", " app", "phone"),
        )
        if rng.random() < 0.1:
            row |= {
                "order_year": choose_or_null(2020, 2024),
                "order_month": choose_or_null(0, 11, 13),
            }
        return row

    def add_duplicates(rows):
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[-1]] * (len(rows) // 8)
        )
        return rng.sample(rows, len(rows))

    n_customers = max(orders // 6, 2)
    n_products = max(orders // 14, 2)
    regions = (
        "North",
        "north",
        "Île",
        "I\N{COMBINING CIRCUMFLEX ACCENT}le",
        "",
        "Ｗest",
        "🌍",
    )
    channels = ("Search", "Social", "search", " Email", "", "Ads|" + "x" * 300)
    categories = (
        "Books",
        "Books ",
        "Toys, Games",
        '32" screens',
        "Café",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "",
        "🌿",
    )
    feed = []
    for change_id in range(max(orders // 3, 1)):
        op = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        order_id = random_id(orders + orders // 5, hot_key_share=0.2) or base_id + 1
        row = {"order_id": order_id} if op == "delete" else random_order(order_id)
        feed.append(
            make_change(
                change_id, op, rng.randrange(30) * 6, row, rng.choice([0, 24, 25, 300])
            )
        )
    return {
        "customers": [
            (
                base_id + n,
                choose_or_null(*regions),
                choose_or_null(*channels),
                random_date(),
            )
            for n in range(n_customers)
        ],
        "orders": add_duplicates([random_order(base_id + n) for n in range(orders)]),
        "order_items": add_duplicates(
            [
                (
                    base_id + n,
                    random_id(orders + orders // 10, 0.2),
                    random_id(n_products, 0.3),
                    random_amount(),
                )
                for n in range(orders * 3)
            ]
        ),
        "products": [
            (
                base_id + n,
                choose_or_null(*categories),
                choose_or_null(0, -12, 10, "33.33", "47.51"),
                choose_or_null("Mug", "a\nb" * 3000),
            )
            for n in range(n_products)
        ],
        "marketing": add_duplicates(
            [
                (1, "Free", 0, 75, random_date()),
                (2, "Flat", 50, 80, random_date()),
                (3, "Flat", 50, 90, random_date()),
            ]
            + [
                (
                    base_id + n,
                    choose_or_null(*channels[:4]),
                    random_amount(),
                    random_amount(),
                    random_date(),
                )
                for n in range(orders // 8)
            ]
        ),
        "order_feed": add_duplicates(feed),
    }
