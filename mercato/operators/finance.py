"""Money reports: collections against revenue, payment exceptions, price realization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import MONEY, is_recognized, month_start, ratio
from mercato.operators.governance import list_price_at
from mercato.operators.orders import distinct_lines, order_balances, order_totals


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Sum of distinct payments per order (exact copies once), with their count."""
    return payments.dropDuplicates(["payment_id"]).groupBy("order_id").agg(
        F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payment_rows"))


def monthly_collections(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Net revenue against money collected per tenant and order month.

    Collected counts every distinct payment of the month's recognized orders,
    whenever it was paid; unpaid_orders counts orders collected below net.
    """
    totals = order_totals(orders, items).join(paid_per_order(payments), "order_id", "left").withColumn(
        "collected", F.coalesce(F.col("paid"), F.lit(0)))
    return (
        totals.groupBy("tenant_id", month_start("order_date").alias("month_start"))
        .agg(
            F.sum("net").cast(MONEY).alias("net_revenue"),
            F.sum("collected").cast(MONEY).alias("collected"),
            F.count(F.when(F.col("collected") < F.col("net"), 1)).alias("unpaid_orders"),
        )
        .select("tenant_id", "month_start", "net_revenue", "collected",
                (F.col("net_revenue") - F.col("collected")).cast(MONEY).alias("outstanding"), "unpaid_orders")
    )


def payment_exceptions(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments disagree with their status or amount, one row per issue.

    OVERPAID (paid above due), UNPAID (recognized, no payment row at all),
    PARTLY_PAID (recognized, 0 < paid < due), PAID_BUT_CANCELLED.
    """
    rows = paid_per_order(payments).select("order_id", "payment_rows")
    bal = order_balances(orders, items, payments).join(rows, "order_id", "left")
    rec = is_recognized("status")
    due, paid = F.col("due"), F.col("paid")
    issues = F.array(
        F.when(due.isNotNull() & (paid > due), F.lit("OVERPAID")),
        F.when(rec & (paid == 0) & F.col("payment_rows").isNull(), F.lit("UNPAID")),
        F.when(rec & due.isNotNull() & (paid > 0) & (paid < due), F.lit("PARTLY_PAID")),
        F.when((F.col("status") == "CANCELLED") & (paid > 0), F.lit("PAID_BUT_CANCELLED")),
    )
    return bal.select("order_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
                      "status", "due", "paid")


def price_realization(orders: DataFrame, items: DataFrame, history: DataFrame) -> DataFrame:
    """Sale revenue against list revenue (list price at order time) per product and month."""
    rec = orders.filter(is_recognized("status")).select("order_id", "order_date")
    lines = distinct_lines(items).join(rec, "order_id").select(
        "order_item_id", "product_id", "order_date", "quantity", "line_total")
    priced = list_price_at(lines, history)
    has = F.col("list_price").isNotNull()
    return (
        priced.groupBy("product_id", month_start("order_date").alias("month_start"))
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(F.when(has, F.col("line_total"))).alias("_sale"),
            F.sum(F.when(has, F.col("quantity").cast("decimal(10,0)") * F.col("list_price"))).alias("_list"),
            F.count(F.when(~has, 1)).alias("unpriced_lines"),
        )
        .select("product_id", "month_start", "units",
                F.coalesce(F.col("_sale"), F.lit(0)).cast(MONEY).alias("sale_revenue"),
                F.coalesce(F.col("_list"), F.lit(0)).cast(MONEY).alias("list_revenue"),
                ratio("_sale", "_list").alias("realization"), "unpriced_lines")
    )


def outbox_backlog(outbox: DataFrame, max_tries: int = 10) -> DataFrame:
    """Pending, exhausted and processed events per tenant and type, and the oldest pending time."""
    ev = outbox.dropDuplicates(["event_id"])
    unprocessed = F.col("processed_at").isNull()
    pending = unprocessed & (F.col("retry_count") < max_tries)
    return ev.groupBy(F.col("tenant_id").cast("bigint").alias("tenant_id"), "event_type").agg(
        F.count(F.when(pending, 1)).alias("pending"),
        F.count(F.when(unprocessed & (F.col("retry_count") >= max_tries), 1)).alias("exhausted"),
        F.count(F.when(~unprocessed, 1)).alias("processed"),
        F.min(F.when(pending, F.col("occurred_at"))).alias("oldest_pending_at"),
    )
