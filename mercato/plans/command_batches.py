"""What one batch of order commands leaves behind: the tables, their history and their audit rows.

Creations are applied first, then payments, then cancellations, each on the state the others left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import work_path
from mercato.sources.tables import Tables
from mercato.streaming.commands import OrderState, apply_commands

# How each table fills the common columns of the order state.
STATE_COLUMNS = {"tenant_id": "bigint", "order_id": "bigint", "product_id": "bigint", "detail": "string",
                 "quantity": "bigint", "amount": "decimal(19,4)"}
STATE_TABLES = {
    "sales_order": {"tenant_id": "coalesce(tenant_id, 1)", "order_id": "order_id", "detail": "status", "amount": "discount_amount"},
    "order_item": {"order_id": "order_id", "product_id": "product_id", "quantity": "quantity", "amount": "unit_price"},
    "product": {"product_id": "product_id", "quantity": "stock_quantity"},
    "payment": {"order_id": "order_id", "detail": "method", "amount": "amount"},
    "idempotency_key": {"tenant_id": "tenant_id", "detail": "idempotency_key", "order_id": "try_cast(resource_id as bigint)"},
}


def _applied(spark: SparkSession, root: str, out_root: str | None) -> str:
    """Apply the command log as one batch; returns the folder of its changes."""
    changes = f"{(out_root or work_path(spark, 'command_batch')).rstrip('/')}/changes"
    apply_commands(Tables(spark, root).order_command, 0, root, changes)
    return changes


def order_state_after_commands(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """All orders, lines, stock, payments and keys after the command log, in common columns; writes the five tables."""
    out = (out_root or work_path(spark, "order_state")).rstrip("/")
    state = OrderState(spark, root, _applied(spark, root, out))
    tables = {"sales_order": state.orders(), "order_item": state.items(), "product": state.products(),
              "payment": state.payments(), "idempotency_key": state.keys()}
    parts = []
    for name, df in tables.items():
        df.distinct().write.mode("overwrite").parquet(f"{out}/{name}")
        values = STATE_TABLES[name]
        parts.append(spark.read.parquet(f"{out}/{name}").select(F.lit(name).alias("table_name"), *[
            F.expr(values.get(column, "null")).cast(kind).alias(column) for column, kind in STATE_COLUMNS.items()]))
    return reduce(DataFrame.unionByName, parts)


def status_history_of_batch(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The status history that the command log adds: one row per request that changed a status."""
    return spark.read.parquet(f"{_applied(spark, root, out_root)}/order_status_history").select(
        "request_seq", "order_id", "from_status", "to_status", "changed_at", "changed_by", "correlation_id", "reason")


def audit_command_batch(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The audit rows that the command log adds: one per request that wrote an order."""
    return spark.read.parquet(f"{_applied(spark, root, out_root)}/order_audit").select(
        "request_seq", "entity_id", "tenant_id", "action_type", "changed_at", "changed_by", "before_json", "after_json")


def resubmitted_creations(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Creation decisions of the command log, and of a second batch that repeats those short of stock.

    Stock that a cancellation returns serves the creations of the next batch.
    """
    changes = _applied(spark, root, out_root)
    short = spark.read.parquet(f"{changes}/decisions").where("command_type = 'CREATE' and error_code = '52004'")
    again = Tables(spark, root).order_command.where("command_type = 'CREATE'").join(
        short.select("request_seq").distinct(), "request_seq", "left_semi")
    apply_commands(again, 1, root, changes)
    batch = F.substring_index("batch_id", "-", 1).cast("int") + 1
    return spark.read.parquet(f"{changes}/decisions").where("command_type = 'CREATE'").select(
        batch.alias("batch"), "request_seq", "outcome", "error_code", "order_id")
