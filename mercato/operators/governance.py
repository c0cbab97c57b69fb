"""Tenant scoping, write guard, audit images and list-price history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import DEFAULT_TENANT, MONEY, tenant_or_default

# JSON options for row images: ISO-8601 local time without fractions.
IMAGE_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss"}


class TenantNotAllowed(PermissionError):
    """Error 54001: the tenant is unknown or inactive."""

    code = 54001


def check_tenant(tenants: DataFrame, tenant_id: int) -> None:
    """Raise 54001 unless the tenant exists and is active (reads at most one row)."""
    found = tenants.filter((F.col("tenant_id") == F.lit(tenant_id)) & F.col("is_active")).limit(1).count()
    if not found:
        raise TenantNotAllowed(f"54001 tenant {tenant_id} is unknown or inactive")


def tenant_filter(tenant_id: int | None) -> Column:
    """The row filter: a legacy NULL tenant counts as tenant 1; no tenant sees nothing."""
    if tenant_id is None:
        return F.lit(False)
    own = F.col("tenant_id") == F.lit(tenant_id)
    return own | F.col("tenant_id").isNull() if tenant_id == DEFAULT_TENANT else own


def tenant_scope(tables: Mapping[str, DataFrame], tenant_id: int | None, tenants: DataFrame) -> dict[str, DataFrame]:
    """Limit customers, products and orders to one tenant; lines and payments follow their orders.

    The filter is a plain predicate, so it is pushed into the Parquet scan.
    Child tables are reduced with a semi-join on the scoped orders.  This is
    a filter, not a security boundary.
    """
    if tenant_id is not None:
        check_tenant(tenants, tenant_id)
    flt = tenant_filter(tenant_id)
    out = {name: tables[name].filter(flt) for name in ("shopper", "product", "sales_order") if name in tables}
    if "sales_order" in out:
        order_ids = out["sales_order"].select("order_id")
        for child in ("order_item", "payment"):
            if child in tables:
                out[child] = tables[child].join(order_ids, "order_id", "left_semi")
    return out


def tenant_write_guard(rows: DataFrame, tenant_id: int) -> tuple[DataFrame, DataFrame]:
    """Split incoming rows into (allowed, blocked) for the session tenant; NULL is blocked."""
    allowed = F.coalesce(F.col("tenant_id") == F.lit(tenant_id), F.lit(False))
    return rows.filter(allowed), rows.filter(~allowed)


def write_guard_flags(rows: DataFrame, key: str, tenant_id: int) -> DataFrame:
    """Per row: its key and whether the session tenant may write it."""
    return rows.select(key, F.coalesce(F.col("tenant_id") == F.lit(tenant_id), F.lit(False)).alias("allowed"))


ORDER_IMAGE = ("order_id", "customer_id", "status", "discount_amount", "order_date")


def audit_changes(
    before: DataFrame,
    after: DataFrame,
    key: str,
    columns: Sequence[str],
    entity_name: str,
    actor: str,
    changed_at: dt.datetime,
) -> DataFrame:
    """Audit rows for touched entities: INSERT, UPDATE or DELETE with JSON images.

    ``before`` and ``after`` hold the touched rows only (every touched row is
    logged, even when nothing changed).  The tenant comes from the new image,
    falling back to the old one; a missing image is NULL.  NULL fields are
    omitted from an image.
    """
    def image(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.col(key).alias("_key"),
            F.col("tenant_id").cast("bigint").alias(f"_{side}_tenant"),
            F.to_json(F.struct(*[F.col(c) for c in columns]), IMAGE_JSON_OPTIONS).alias(f"{side}_json"),
            F.lit(True).alias(f"_{side}"),
        )

    joined = image(before, "before").join(image(after, "after"), "_key", "full_outer")
    action = (F.when(F.col("_before").isNull(), "INSERT").when(F.col("_after").isNull(), "DELETE")
              .otherwise("UPDATE"))
    return joined.select(
        F.lit(entity_name).alias("entity_name"),
        F.col("_key").cast("string").alias("entity_id"),
        F.coalesce(F.col("_after_tenant"), F.col("_before_tenant")).alias("tenant_id"),
        action.alias("action_type"),
        F.lit(changed_at).alias("changed_at"),
        F.lit(actor).alias("changed_by"),
        F.lit(None).cast("string").alias("correlation_id"),
        "before_json", "after_json",
    )


def audit_status_changes(changes: DataFrame, orders: DataFrame, actor: str = "etl") -> DataFrame:
    """Audit rows for status changes of orders: one per request, with the order just before and just after it.

    ``changes`` has request_seq, order_id, from_status (NULL for a new order),
    to_status, changed_at and correlation_id.  ``orders`` gives the other
    columns of the images.
    """
    def image(status: str) -> Column:
        return F.to_json(F.struct(*[F.col(status if c == "status" else c).alias(c) for c in ORDER_IMAGE]), IMAGE_JSON_OPTIONS)

    is_new = F.col("from_status").isNull()
    touched = changes.select("request_seq", "order_id", "from_status", "to_status", "changed_at", "correlation_id")
    return touched.join(orders, "order_id").select(
        "request_seq", F.lit("sales_order").alias("entity_name"), F.col("order_id").cast("string").alias("entity_id"),
        F.col("tenant_id").cast("bigint").alias("tenant_id"), F.when(is_new, "INSERT").otherwise("UPDATE").alias("action_type"),
        "changed_at", F.lit(actor).alias("changed_by"), "correlation_id",
        F.when(~is_new, image("from_status")).alias("before_json"), image("to_status").alias("after_json"))


def price_history_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply price changes: close each changed product's open versions, open new ones.

    ``changes`` has product_id, new_price and changed_at; a NULL new_price is
    a delete, which only closes.  Several changes to one product follow each
    other, each ending at the next.  Open versions have a NULL valid_to.  Other
    rows keep their values and ids; new versions have a NULL id until
    numbered by the table's owner.
    """
    rows = history.dropDuplicates()
    closing = changes.groupBy("product_id").agg(F.min("changed_at").alias("_close_at"))
    closed = rows.join(closing, "product_id", "left").withColumn(
        "valid_to",
        F.when(F.col("valid_to").isNull() & F.col("_close_at").isNotNull(), F.col("_close_at"))
        .otherwise(F.col("valid_to"))).drop("_close_at")
    following = F.lead("changed_at").over(Window.partitionBy("product_id").orderBy("changed_at", "new_price"))
    opened = changes.withColumn("_end", following).filter(F.col("new_price").isNotNull()).select(
        F.lit(None).cast("bigint").alias("price_history_id"), "product_id",
        F.col("new_price").cast(MONEY).alias("price"), F.col("changed_at").alias("valid_from"),
        F.col("_end").cast("timestamp_ntz").alias("valid_to"))
    return closed.select("price_history_id", "product_id", "price", "valid_from", "valid_to").unionByName(opened)


def list_price_at(lines: DataFrame, history: DataFrame, time_column: str = "order_date") -> DataFrame:
    """Add ``list_price``: the version valid at each line's time (``[valid_from, valid_to)``).

    A time equal to a change gets the new price; when several versions
    match, the latest valid_from wins, then the highest id.  Lines without a
    match keep a NULL.

    This is a range join.  Each version is spread over the calendar months
    it covers (open versions up to the month of the latest line, a one-row
    aggregate), and the versions of a product that overlap a month are kept as
    one row.  A line therefore meets one row, in which it looks for the version
    of its exact time, so a long price history does not multiply the lines of a
    best-selling product.  Spread over months, even a small history is large,
    so it is shuffled rather than broadcast.  Versions that end before they
    start never match and are dropped first.
    """
    t = F.col(time_column)
    # The month of the latest line bounds open versions (one value reaches the driver).
    latest = lines.agg(F.max(F.to_date(t))).first()[0]
    last_month = F.lit(latest.replace(day=1) if latest else None).cast("date")
    first, end = F.trunc(F.to_date("valid_from"), "MM"), F.least(F.trunc(F.to_date("valid_to"), "MM"), last_month)
    versions = (
        history.dropDuplicates()
        .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
        .filter(first <= end)
        .select(F.col("product_id").alias("_pid"), F.explode(F.sequence(first, end, F.expr("INTERVAL 1 MONTH"))).alias("_vmonth"),
                F.struct("valid_from", "price_history_id", "price", "valid_to").alias("_version"))
        .groupBy("_pid", "_vmonth").agg(F.collect_list("_version").alias("_versions"))
    )
    valid = F.filter("_versions", lambda v: (v["valid_from"] <= t) & (v["valid_to"].isNull() | (t < v["valid_to"])))
    keyed = lines.withColumn("_month", F.trunc(F.to_date(t), "MM"))
    same_month = (F.col("product_id") == F.col("_pid")) & (F.col("_month") == F.col("_vmonth"))
    # The month stays a key when repeated lines are removed, so that the join's partitions serve for that, too.
    return (
        keyed.join(versions.hint("merge"), same_month, "left")
        .select(*lines.columns, "_month", F.array_max(valid)["price"].alias("list_price"))
        .distinct().drop("_month")
    )


def price_as_of(history: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """List price valid at each distinct line's order time (lines of existing orders)."""
    lines = items.dropDuplicates(["order_item_id"]).select("order_item_id", "order_id", "product_id").join(
        orders.select("order_id", "order_date"), "order_id")
    return list_price_at(lines.select("order_item_id", "product_id", "order_date"), history).select(
        "order_item_id", "product_id", "order_date", F.col("list_price").cast(MONEY).alias("list_price"))


def backfill_tenant(df: DataFrame, default: int = 1) -> DataFrame:
    """Assign rows that predate tenancy to the default tenant; ``was_null`` marks them."""
    return df.withColumn("was_null", F.col("tenant_id").isNull()).withColumn(
        "tenant_id", tenant_or_default("tenant_id", default))
