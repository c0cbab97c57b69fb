"""Order-lifecycle jobs over the command log, writing their effects.

Each job decides a batch of commands and writes every table it changes
under ``<out>/<table>/batch_id=<batch>-<job>`` in overwrite mode, so rerunning a
batch replaces its own output and changes nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import lifecycle
from mercato.operators.governance import audit_status_changes
from mercato.session import work_path
from mercato.sources.sinks import append_batch
from mercato.sources.tables import Tables

AS_OF = dt.datetime(2027, 1, 1)
DEFAULT_BATCH = "commands"


def write_effects(out_root: str, batch_id: str, tables: dict[str, DataFrame | None]) -> None:
    """Write each produced table as one retryable batch."""
    for name, df in tables.items():
        if df is not None:
            append_batch(df, f"{out_root.rstrip('/')}/{name}", batch_id)


def _stable(df: DataFrame) -> DataFrame:
    """Materialize decisions once (to the shared checkpoint folder) before
    deriving several tables from them."""
    return df.checkpoint(eager=True)


def validate_order_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lifecycle.validate_order_requests(t.order_command, t.shopper, t.product)


def reserve_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    accepted, _ = lifecycle.reserve_stock(t.order_command, t.shopper, t.product)
    return accepted


def reserve_stock_remaining(spark: SparkSession, root: str) -> DataFrame:
    """Stock left per product after the accepted reservations."""
    t = Tables(spark, root)
    _, remaining = lifecycle.reserve_stock(t.order_command, t.shopper, t.product)
    return remaining


def _creation_tables(result: lifecycle.CreationResult) -> dict[str, DataFrame | None]:
    return {
        "order_decisions": result.decisions,
        "sales_order": result.orders,
        "order_item": result.items,
        "stock_movement": result.movements,
        "product": result.products,
        "order_status_history": result.history,
        "order_audit": audit_status_changes(result.history, result.orders),
        "idempotency_key": result.keys,
        "outbox_event": result.outbox,
    }


def create_orders(spark: SparkSession, root: str, out_root: str | None = None,
                  batch_id: str = DEFAULT_BATCH) -> DataFrame:
    """Plain order creation over the CREATE commands; writes its effects."""
    t = Tables(spark, root)
    result = lifecycle.create_orders(t.order_command, t.shopper, t.product, t.sales_order, t.order_item,
                                     t.stock_movement)
    write_effects(out_root or work_path(spark, "create_orders"), f"{batch_id}-create", _creation_tables(result))
    return result.decisions


def create_orders_idempotent(spark: SparkSession, root: str, out_root: str | None = None,
                             batch_id: str = DEFAULT_BATCH) -> DataFrame:
    """Idempotent order creation over the CREATE commands; writes its effects."""
    t = Tables(spark, root)
    result = lifecycle.create_orders_idempotent(
        t.order_command, t.shopper, t.product, t.idempotency_key, t.sales_order, t.order_item, t.stock_movement)
    write_effects(out_root or work_path(spark, "create_orders_idempotent"), f"{batch_id}-create", _creation_tables(result))
    return result.decisions


def register_payments(spark: SparkSession, root: str, out_root: str | None = None,
                      batch_id: str = DEFAULT_BATCH) -> DataFrame:
    """Apply the PAY commands; writes accepted payments and order statuses."""
    t = Tables(spark, root)
    result = lifecycle.register_payments(t.order_command, t.sales_order, t.order_item, t.payment)
    decisions = result.decisions
    paid = decisions.filter(F.col("outcome") == "ACCEPTED").select("order_id").distinct()
    write_effects(out_root or work_path(spark, "register_payments"), f"{batch_id}-pay", {
        "payment_decisions": decisions, "payment": result.payments, "order_status_history": result.history,
        "order_audit": audit_status_changes(result.settlements, t.sales_order),
        "sales_order": result.orders.join(paid, "order_id", "left_semi")})
    return decisions


def cancel_orders(spark: SparkSession, root: str, out_root: str | None = None,
                  batch_id: str = DEFAULT_BATCH) -> DataFrame:
    """Apply the CANCEL commands; writes statuses, movements, stock, history, events."""
    t = Tables(spark, root)
    result = lifecycle.cancel_orders(t.order_command, t.sales_order, t.order_item, t.product, t.stock_movement)
    decisions = _stable(result.decisions)
    gone = decisions.filter(F.col("outcome") == "CANCELLED").select("order_id").distinct()
    write_effects(out_root or work_path(spark, "cancel_orders"), f"{batch_id}-cancel", {
        "cancel_decisions": decisions, "sales_order": result.orders.join(gone, "order_id", "left_semi"), "stock_movement": result.movements,
        "product": result.products, "order_status_history": result.history, "outbox_event": result.outbox,
        "order_audit": audit_status_changes(result.history, t.sales_order)})
    return decisions


def resolve_idempotency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lifecycle.resolve_idempotency(t.order_command, t.idempotency_key)


def assign_order_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lifecycle.assign_order_ids(t.order_command, t.sales_order)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """History rows of every order change made by creating, paying and cancelling over the command log."""
    t = Tables(spark, root)
    created = lifecycle.create_orders_idempotent(
        t.order_command, t.shopper, t.product, t.idempotency_key, t.sales_order, t.order_item, t.stock_movement)
    cancelled = lifecycle.cancel_orders(t.order_command, t.sales_order, t.order_item, t.product, t.stock_movement)
    paid = lifecycle.register_payments(t.order_command, t.sales_order, t.order_item, t.payment)
    return lifecycle.status_transitions(created.history, paid.history, cancelled.history)


def claim_outbox_batch(spark: SparkSession, root: str, out_root: str | None = None,
                       batch_size: int = 100) -> DataFrame:
    """Claim the next outbox batch; writes the outbox with raised retry counts."""
    claimed, after = lifecycle.claim_outbox_batch(Tables(spark, root).outbox_event, batch_size)
    claimed = _stable(claimed)
    after.write.mode("overwrite").parquet(out_root or work_path(spark, "outbox_event"))
    return claimed


def expired_idempotency_keys(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Keys expired as of the run time; writes the key table without them."""
    expired, kept = lifecycle.expired_keys(Tables(spark, root).idempotency_key, AS_OF)
    kept.write.mode("overwrite").parquet(out_path or work_path(spark, "idempotency_key"))
    return expired.select("tenant_id", "idempotency_key", "created_at", "expires_at")
