"""A small garden shop built by the tests: 6 products, 4 customers, 8 orders and 12 lines.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

PRODUCTS = [  # product_id, category_id, unit_price, opening stock, reorder level
    (1, 1, D("12.50"), 40, 5),
    (2, 2, D("80"), 10, 2),
    (3, 1, D("5"), 200, 50),
    (4, 3, D("30"), 25, 4),
    (5, 2, D("200"), 6, 1),
    (6, 4, D("2"), 500, 100),
]
ORDERS = [  # order_id, customer_id, order_date, status, discount
    (1, 3, dt.datetime(2026, 2, 4, 9, 0), "PAID", D("5")),
    (2, 1, dt.datetime(2026, 2, 14, 11, 45), "SHIPPED", D("0")),
    (3, 2, dt.datetime(2026, 2, 27, 16, 5), "PENDING", D("0")),
    (4, 1, dt.datetime(2026, 3, 2, 8, 30), "PAID", D("10")),
    (5, 4, dt.datetime(2026, 3, 15, 20, 10), "PAID", D("0")),
    (6, 3, dt.datetime(2026, 4, 1, 12, 0), "CANCELLED", D("0")),
    (7, 4, dt.datetime(2026, 5, 9, 7, 55), "SHIPPED", D("20")),
    (8, 1, dt.datetime(2026, 5, 20, 18, 25), "PAID", D("0")),
]
LINES = [  # order_id, product_id, quantity
    (1, 1, 4), (1, 3, 8), (2, 5, 1), (3, 2, 1), (4, 4, 3), (4, 6, 25), (5, 2, 3), (6, 1, 1), (7, 5, 2), (7, 3, 4),
    (8, 1, 2), (8, 6, 6),
]
STOCK_AFTER_SALES = {1: 34, 2: 7, 3: 188, 4: 22, 5: 3, 6: 469}
AS_OF = dt.datetime(2026, 6, 1)

ORDER_SCHEMA = ("order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, "
                "discount_amount decimal(19,4), notes string, tenant_id bigint")
ITEM_SCHEMA = "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(19,4)"
PRODUCT_SCHEMA = ("product_id bigint, category_id bigint, sku string, name string, unit_price decimal(19,4), "
                  "stock_quantity int, reorder_level int, tenant_id bigint")
CUSTOMER_SCHEMA = ("customer_id bigint, full_name string, email string, document_number string, "
                   "created_at timestamp_ntz, is_active boolean, tenant_id bigint")
MOVEMENT_SCHEMA = ("movement_id bigint, product_id bigint, order_id bigint, movement_type string, quantity int, "
                   "occurred_at timestamp_ntz, reason string")


def orders(spark, rows=ORDERS):
    return spark.createDataFrame([(o, c, d, s, disc, None, 1) for o, c, d, s, disc in rows], ORDER_SCHEMA)


def items(spark, lines=LINES):
    price = {p: u for p, _, u, _, _ in PRODUCTS}
    return spark.createDataFrame(
        [(i + 1, o, p, q, price[p]) for i, (o, p, q) in enumerate(lines)], ITEM_SCHEMA)


def products(spark, stock_after_sales: bool = False):
    return spark.createDataFrame(
        [(p, c, f"SKU-{p}", f"Product {p}", u, STOCK_AFTER_SALES[p] if stock_after_sales else s, r, 1)
         for p, c, u, s, r in PRODUCTS], PRODUCT_SCHEMA)


def customers(spark, n: int = 4):
    return spark.createDataFrame(
        [(c, f"Customer {c}", f"c{c}@example.test", None, dt.datetime(2026, 1, 1), True, 1) for c in range(1, n + 1)],
        CUSTOMER_SCHEMA)
