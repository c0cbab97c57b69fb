"""Data-quality checks: each returns the violating rows.

Column, rule and uniqueness checks cover every table in one scan per table
(failed rules are collected into an array and exploded), foreign keys are
anti-joins, and the numbered business checks are small aggregations.  The
report runs every check and counts its rows; unlike a test script that stops
at the first failure, it reports all of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import email_key, is_json_document, is_recognized, tenant_or_default
from mercato.operators.orders import distinct_lines, order_balances
from mercato.sources.schemas import TABLES

# Tables whose exact copies share the value of their first column.
COPIES_SHARE_KEY = ("order_item", "payment", "stock_movement", "outbox_event", "order_command")

# Allowed values of list-valued columns, compared exactly.
PLAN_CODES = ("STARTER", "PRO", "ENTERPRISE")
ORDER_STATUSES = ("PENDING", "PAID", "SHIPPED", "CANCELLED")
PAYMENT_METHODS = ("PIX", "CARD", "BOLETO", "TRANSFER")
MOVEMENT_TYPES = ("IN", "OUT")


# Range, list and JSON rules per table: (rule name, condition that must hold).
# A condition that evaluates to NULL passes, as a CHECK constraint does.
def table_rules() -> dict[str, list[tuple[str, Column]]]:
    """Rules per table (built on call: Columns need an active session)."""
    return {
        "tenant": [("plan_code in list", F.col("plan_code").isin(*PLAN_CODES))],
        "product": [
            ("unit_price > 0", F.col("unit_price") > 0),
            ("stock_quantity >= 0", F.col("stock_quantity") >= 0),
            ("reorder_level >= 0", F.col("reorder_level") >= 0),
        ],
        "product_price_history": [("price > 0", F.col("price") > 0)],
        "sales_order": [
            ("status in list", F.col("status").isin(*ORDER_STATUSES)),
            ("discount_amount >= 0", F.col("discount_amount") >= 0),
        ],
        "order_item": [("quantity > 0", F.col("quantity") > 0), ("unit_price > 0", F.col("unit_price") > 0)],
        "payment": [("amount > 0", F.col("amount") > 0), ("method in list", F.col("method").isin(*PAYMENT_METHODS))],
        "stock_movement": [
            ("movement_type in list", F.col("movement_type").isin(*MOVEMENT_TYPES)),
            ("quantity > 0", F.col("quantity") > 0),
        ],
        "outbox_event": [
            ("payload is JSON", is_json_document("payload")),
            ("retry_count >= 0", F.col("retry_count") >= 0),
        ],
        "idempotency_key": [("expires_at > created_at", F.col("expires_at") > F.col("created_at"))],
    }


# Primary and unique keys: (table, columns).  Email and SKU compare
# lower-cased without trailing blanks; everything else exactly.
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("tenant", ("tenant_id",)), ("tenant", ("tenant_key",)),
    ("category", ("category_id",)), ("category", ("name",)),
    ("shopper", ("customer_id",)), ("shopper", ("email",)),
    ("product", ("product_id",)), ("product", ("sku",)),
    ("product_price_history", ("price_history_id",)),
    ("sales_order", ("order_id",)),
    ("order_item", ("order_item_id",)), ("order_item", ("order_id", "product_id")),
    ("payment", ("payment_id",)),
    ("stock_movement", ("movement_id",)),
    ("outbox_event", ("event_id",)),
    ("idempotency_key", ("tenant_id", "idempotency_key")),
]
CASE_BLIND_KEYS = {("shopper", "email"), ("product", "sku")}

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("shopper", "tenant_id", "tenant", "tenant_id"),
    ("product", "tenant_id", "tenant", "tenant_id"),
    ("sales_order", "tenant_id", "tenant", "tenant_id"),
    ("idempotency_key", "tenant_id", "tenant", "tenant_id"),
    ("outbox_event", "tenant_id", "tenant", "tenant_id"),
    ("product", "category_id", "category", "category_id"),
    ("sales_order", "customer_id", "shopper", "customer_id"),
    ("order_item", "order_id", "sales_order", "order_id"),
    ("payment", "order_id", "sales_order", "order_id"),
    ("stock_movement", "order_id", "sales_order", "order_id"),
    ("order_item", "product_id", "product", "product_id"),
    ("stock_movement", "product_id", "product", "product_id"),
    ("product_price_history", "product_id", "product", "product_id"),
]


def _once(name: str, violations: DataFrame) -> DataFrame:
    """Copies break the same rules, so only the violations are compared, not the whole table."""
    return violations.distinct() if name in COPIES_SHARE_KEY else violations


def _row_key(name: str) -> Column:
    return F.col(TABLES[name].key).cast("string").alias("row_key")


def _explode_failures(name: str, df: DataFrame, failures: list[Column], fields: list[str]) -> DataFrame:
    arr = F.filter(F.array(*failures), lambda x: x.isNotNull())
    out = df.select(F.lit(name).alias("table_name"), _row_key(name), F.explode(arr).alias("_f"))
    return _once(name, out.select("table_name", "row_key", *[F.col(f"_f.{f}").alias(f) for f in fields]))


def check_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL in a required column, or text longer than its declared length (characters)."""
    parts = []
    for name, df in tables.items():
        spec = TABLES.get(name)
        if spec is None or name == "order_command":
            continue
        failures = [
            F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("NOT_NULL").alias("rule")))
            for c in spec.required
        ] + [
            F.when(F.char_length(F.col(c)) > n,
                   F.struct(F.lit(c).alias("column_name"), F.lit("MAX_LENGTH").alias("rule")))
            for c, n in spec.max_length.items()
        ]
        parts.append(_explode_failures(name, df, failures, ["column_name", "rule"]))
    return reduce(DataFrame.unionByName, parts)


def check_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking a range, list or JSON rule; a rule on a NULL value passes."""
    parts = []
    for name, rules in table_rules().items():
        if name not in tables:
            continue
        failures = [F.when(~F.coalesce(cond, F.lit(True)), F.struct(F.lit(rule).alias("rule"))) for rule, cond in rules]
        parts.append(_explode_failures(name, tables[name], failures, ["rule"]))
    return reduce(DataFrame.unionByName, parts)


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by more than one stored row (an exact copy counts)."""
    parts = []
    for name, cols in UNIQUE_KEYS:
        if name not in tables:
            continue
        keyed = [email_key(c).alias(c) if (name, c) in CASE_BLIND_KEYS else F.col(c) for c in cols]
        counted = tables[name].select(*keyed).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.filter(F.col("row_count") > 1).select(
            F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference finds no parent row."""
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        rows = tables[child].filter(F.col(ccol).isNotNull()).select(
            _row_key(child), F.col(ccol).cast("bigint").alias("missing_value"))
        keys = tables[parent].select(F.col(pcol).cast("bigint").alias("missing_value")).distinct()
        parts.append(_once(child, rows.join(keys, "missing_value", "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"), "row_key", "missing_value")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Email keys used by more than one customer (check 51001)."""
    return (
        customers.select(email_key("email").alias("email_key"), "customer_id")
        .groupBy("email_key").agg(F.count_distinct("customer_id").alias("customer_count"))
        .filter(F.col("customer_count") > 1)
    )


def invalid_products(products: DataFrame) -> DataFrame:
    """Negative stock, or a price that is not positive (check 51002)."""
    return products.filter((F.col("stock_quantity") < 0) | (F.col("unit_price") <= 0)).select(
        "product_id", "sku", "stock_quantity", "unit_price")


def overpaid_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with lines whose distinct payments exceed the amount due (check 51003)."""
    return order_balances(orders, items, payments).filter(
        F.col("due").isNotNull() & (F.col("paid") > F.col("due"))).select("order_id", "due", "paid")


def duplicate_order_lines(items: DataFrame) -> DataFrame:
    """A product on more than one distinct line of one order (check 51004)."""
    return (
        distinct_lines(items).groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .filter(F.col("line_count") > 1)
    )


def finalized_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """PAID or SHIPPED orders with no payment row at all (check 51005)."""
    return orders.filter(is_recognized("status")).select("order_id", "status").join(
        payments.select("order_id").distinct(), "order_id", "left_anti")


def cross_tenant_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose tenant differs from their customer's (check 55001)."""
    o = orders.select("order_id", "customer_id", tenant_or_default("tenant_id").alias("order_tenant_id"))
    c = customers.select("customer_id", tenant_or_default("tenant_id").alias("customer_tenant_id"))
    return o.join(c, "customer_id").filter(F.col("order_tenant_id") != F.col("customer_tenant_id")).select(
        "order_id", "order_tenant_id", "customer_tenant_id")


def duplicate_idempotency_keys(keys: DataFrame) -> DataFrame:
    """A key stored more than once within a tenant (check 55002)."""
    return (
        keys.groupBy("tenant_id", "idempotency_key").agg(F.count(F.lit(1)).alias("key_count"))
        .filter(F.col("key_count") > 1)
    )


def invalid_outbox_events(outbox: DataFrame) -> DataFrame:
    """Payload that is not a JSON object or array, or negative tries (check 55003)."""
    failures = F.array(
        F.when(~F.coalesce(is_json_document("payload"), F.lit(True)), F.lit("INVALID_PAYLOAD")),
        F.when(F.col("retry_count") < 0, F.lit("NEGATIVE_RETRY")),
    )
    return outbox.select("event_id", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("reason")).distinct()


def missing_lifecycle_events(orders: DataFrame, outbox: DataFrame) -> DataFrame:
    """Orders with events whose lifecycle event count is not 1 (2 when cancelled) (check 55007)."""
    counted = (
        outbox.filter(F.col("aggregate_type") == "Order")
        .groupBy("aggregate_id")
        .agg(F.count_distinct(
            F.when(F.col("event_type").isin("OrderCreated", "OrderCancelled"), F.col("event_id"))).alias("event_count"))
    )
    return (
        orders.select("order_id", "status", F.col("order_id").cast("string").alias("aggregate_id"))
        .join(counted, "aggregate_id")
        .withColumn("expected_count", F.when(F.col("status") == "CANCELLED", 2).otherwise(1))
        .filter(F.col("event_count") != F.col("expected_count"))
        .select("order_id", "status", "event_count", "expected_count")
    )


def reconcile_stock(before: DataFrame, after: DataFrame, movements: DataFrame) -> DataFrame:
    """Products whose stock change differs from the net of the run's movements.

    Compares changes, not totals: opening stock has no movement.
    """
    from mercato.operators.ledger import movement_totals

    change = before.select("product_id", F.col("stock_quantity").alias("stock_before")).join(
        after.select("product_id", F.col("stock_quantity").alias("stock_after")), "product_id", "full_outer")
    net = movement_totals(movements).select(
        "product_id", (F.col("in_quantity") - F.col("out_quantity")).alias("net_movement"))
    return (
        change.join(net, "product_id", "full_outer")
        .withColumn("net_movement", F.coalesce(F.col("net_movement"), F.lit(0)))
        .withColumn("stock_change",
                    F.coalesce(F.col("stock_after"), F.lit(0)) - F.coalesce(F.col("stock_before"), F.lit(0)))
        .filter(F.col("stock_change") != F.col("net_movement"))
        .select("product_id", "stock_before", "stock_after", "stock_change", "net_movement")
    )


# Rules of the report with their numeric codes (NULL for schema-level checks).
REPORT_CODES = {
    "duplicate_emails": 51001,
    "invalid_products": 51002,
    "overpaid_orders": 51003,
    "duplicate_order_lines": 51004,
    "finalized_without_payment": 51005,
    "cross_tenant_orders": 55001,
    "duplicate_idempotency_keys": 55002,
    "invalid_outbox_events": 55003,
    "check_columns": None,
    "check_unique": None,
    "check_foreign_keys": None,
    "check_rules": None,
}


def all_checks(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    t = tables
    return {
        "duplicate_emails": duplicate_emails(t["shopper"]),
        "invalid_products": invalid_products(t["product"]),
        "overpaid_orders": overpaid_orders(t["sales_order"], t["order_item"], t["payment"]),
        "duplicate_order_lines": duplicate_order_lines(t["order_item"]),
        "finalized_without_payment": finalized_without_payment(t["sales_order"], t["payment"]),
        "cross_tenant_orders": cross_tenant_orders(t["sales_order"], t["shopper"]),
        "duplicate_idempotency_keys": duplicate_idempotency_keys(t["idempotency_key"]),
        "invalid_outbox_events": invalid_outbox_events(t["outbox_event"]),
        "check_columns": check_columns(t),
        "check_unique": check_unique(t),
        "check_foreign_keys": check_foreign_keys(t),
        "check_rules": check_rules(t),
    }


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rule, code and violation count for every check, zero counts included."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("violation_count")).select(
            F.lit(rule).alias("rule"), F.lit(REPORT_CODES[rule]).cast("int").alias("code"), "violation_count")
        for rule, df in all_checks(tables).items()
    ]
    return reduce(DataFrame.unionByName, counts)
