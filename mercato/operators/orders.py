"""Order-level building blocks: distinct lines, order totals, balances.

Lines are deduplicated by ``order_item_id`` (exact copies share it) and
aggregated per order *before* any join, so the join is one-to-one and never
multiplies rows.  Aggregates are hash aggregates with map-side partial
aggregation, which keeps a hot order or product from overloading one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import MONEY, RECOGNIZED_STATUSES, is_recognized, line_total, tenant_or_default


def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines with exact copies removed, plus the exact line total.

    The lines are dealt by order first, so that removing copies, totalling an
    order and joining it all use the same shuffle.
    """
    lines = items.repartition("order_id").dropDuplicates(["order_id", "order_item_id"])
    return lines.withColumn("line_total", line_total())


def line_totals(items: DataFrame) -> DataFrame:
    """Exact line total for every distinct order line, whatever its order."""
    return distinct_lines(items).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_total")


def lines_per_order(items: DataFrame) -> DataFrame:
    """Gross, units and line count per order (one row per order with lines)."""
    return distinct_lines(items).groupBy("order_id").agg(
        F.sum("line_total").alias("gross"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("line_count"),
    )


def recognized_orders(orders: DataFrame, statuses: Sequence[str] | None = RECOGNIZED_STATUSES) -> DataFrame:
    """Orders whose revenue counts (PAID or SHIPPED by default; ``None`` keeps
    every status), tenant filled in."""
    chosen = orders if statuses is None else orders.filter(F.col("status").isin(*statuses))
    return chosen.select(
        "order_id", "customer_id", tenant_or_default("tenant_id").alias("tenant_id"),
        "order_date", "status", "discount_amount")


def lines_of(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines of the given orders only (a semi-join on order_id).

    Used when a job works on a slice of the orders -- a date range, a batch
    of requests -- so that only their lines are deduplicated and totalled,
    not the whole history.  Adaptive execution broadcasts the order ids when
    they turn out small.
    """
    return items.join(orders.select("order_id").distinct(), "order_id", "left_semi")


def order_totals(orders: DataFrame, items: DataFrame,
                 statuses: Sequence[str] | None = RECOGNIZED_STATUSES, restrict_lines: bool = False) -> DataFrame:
    """Gross, discount, net, units and line count per recognized order with lines.

    Net is gross minus the order-level discount, taken once per order; it
    may be negative when the discount exceeds the gross.  With
    ``restrict_lines`` (for a slice of the orders) only the lines of those
    orders are totalled.
    """
    rec = recognized_orders(orders, statuses)
    per_order = lines_per_order(lines_of(items, rec) if restrict_lines else items)
    return rec.join(per_order, "order_id", "inner").select(
        "order_id", "customer_id", "tenant_id", "order_date",
        F.col("gross").cast(MONEY).alias("gross"),
        F.col("discount_amount").cast(MONEY).alias("discount_amount"),
        (F.col("gross") - F.col("discount_amount")).cast(MONEY).alias("net"),
        "units", "line_count",
    )


def allocate_discount(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Split each recognized order's discount equally over its distinct lines.

    The share is per line, not by value.  Shares are doubles (a third of a
    cent has no exact decimal); order totals elsewhere stay exact because they
    subtract the discount once per order.
    """
    lines = distinct_lines(items)
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    rec = orders.filter(is_recognized("status")).select("order_id", "discount_amount")
    share = (F.col("discount_amount").cast("double") / F.col("line_count"))
    return (
        lines.join(rec, "order_id").join(counts, "order_id")
        .select("order_item_id", "order_id", "product_id", "line_total",
                share.alias("discount_share"),
                (F.col("line_total").cast("double") - share).alias("net_line"))
    )


def order_balances(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Amount due, paid and outstanding per order, any status.

    Lines and payments are totalled separately and joined to the orders, so
    neither multiplies the other.  An order without lines has no due.
    """
    due = lines_per_order(items).select("order_id", "gross")
    paid = (payments.repartition("order_id").dropDuplicates(["order_id", "payment_id"])
            .groupBy("order_id").agg(F.sum("amount").alias("paid")))
    return (
        orders.select("order_id", "status", "discount_amount")
        .join(due, "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id", "status",
            (F.col("gross") - F.col("discount_amount")).cast(MONEY).alias("due"),
            F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY).alias("paid"),
        )
        .withColumn("outstanding", (F.col("due") - F.col("paid")).cast(MONEY))
    )
