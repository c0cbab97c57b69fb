"""Keeping the shop's tables in order: archive, merge customers, deliver events, value the stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import MONEY, email_key, is_json_document, tenant_or_default
from mercato.operators.governance import list_price_at
from mercato.operators.orders import order_balances


def closed_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, keep_from: dt.datetime) -> DataFrame:
    """Orders before ``keep_from`` for which no payment or cancellation could still be accepted.

    Those are cancelled ones, and shipped ones that are paid in full or have no lines.
    """
    old = orders.filter(F.col("order_date") < F.lit(keep_from))
    settled = order_balances(old.filter(F.col("status") == "SHIPPED"), items, payments).filter("due is null or paid >= due")
    return old.filter(F.col("status") == "CANCELLED").unionByName(old.join(settled, "order_id", "left_semi"))


def merged_customers(customers: DataFrame) -> DataFrame:
    """The customer that remains for each one: ``customer_id``, ``remaining_id``.

    Customers of one tenant with the same email, but for case and trailing
    blanks, are one; the lowest id remains.
    """
    keyed = customers.select("customer_id", tenant_or_default("tenant_id").alias("tenant"), email_key("email").alias("email"))
    lowest = keyed.groupBy("tenant", "email").agg(F.min("customer_id").alias("remaining_id"))
    return keyed.join(lowest, ["tenant", "email"], "left").select(
        "customer_id", F.coalesce("remaining_id", "customer_id").alias("remaining_id"))


def drained_outbox(outbox: DataFrame, now: dt.datetime, accepts: Column | None = None, max_tries: int = 10) -> DataFrame:
    """The outbox after offering all pending events until each is delivered or out of tries.

    ``accepts`` says whether the receiver takes an event; by default it takes
    well-formed JSON payloads.  It answers the same at every try, so an
    accepted event needs one more try and a refused one uses up all of them.
    ``delivered`` marks the events that were delivered now.
    """
    pending = F.col("processed_at").isNull() & (F.col("retry_count") < max_tries)
    taken = F.coalesce(is_json_document("payload") if accepts is None else accepts, F.lit(False))
    changes = {
        "processed_at": F.when(F.col("delivered"), F.lit(now)).otherwise(F.col("processed_at")),
        "last_error": F.when(F.col("refused"), F.lit("INVALID_PAYLOAD")).otherwise(F.col("last_error")),
        "retry_count": F.when(F.col("delivered"), F.col("retry_count") + 1).when(F.col("refused"), max_tries)
        .otherwise(F.col("retry_count")).cast("int"),
    }
    return (outbox.dropDuplicates(["event_id"]).withColumns({"delivered": pending & taken, "refused": pending & ~taken})
            .withColumns(changes).drop("refused"))


def month_end_stock_value(products: DataFrame, movements: DataFrame, history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Stock and its value at list price at the end of each month from ``first`` to ``last`` (first days of months).

    Today's stock less all later movements is the stock at a month's end.
    Movements are totalled per product and month before they meet the products.
    """
    change = F.when(F.col("movement_type") == "IN", F.col("quantity")).when(F.col("movement_type") == "OUT", -F.col("quantity"))
    # A movement comes after the end of the month before it, and of all earlier months.
    before = F.least(F.add_months(F.trunc(F.to_date("occurred_at"), "MM"), -1), F.lit(last))
    later = (movements.dropDuplicates(["movement_id"]).groupBy("product_id", before.alias("month_start"))
             .agg(F.sum(change).alias("net")))
    months = products.select("product_id", "stock_quantity", F.explode(
        F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    from_last = Window.partitionBy("product_id").orderBy(F.desc("month_start")).rowsBetween(Window.unboundedPreceding, 0)
    stock = months.join(later, ["product_id", "month_start"], "left").select(
        "product_id", "month_start",
        (F.col("stock_quantity") - F.coalesce(F.sum("net").over(from_last), F.lit(0))).cast("bigint").alias("closing_stock"),
        F.add_months("month_start", 1).cast("timestamp_ntz").alias("month_end"))
    return list_price_at(stock, history, "month_end").select(
        "product_id", "month_start", "closing_stock", F.col("list_price").cast(MONEY).alias("list_price"),
        (F.col("closing_stock") * F.col("list_price")).cast(MONEY).alias("stock_value"))
