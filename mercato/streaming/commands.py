"""The command log as a stream: create, pay and cancel per micro-batch, in that order.

Order state is the raw tables plus the changes written by earlier
micro-batches (new rows, status changes, stock movements).  Every change is
written under its micro-batch id and stage.  A stage reads only what earlier
batches and stages wrote, so a batch replayed after a restart decides as it
did before and rewrites its own changes.  Stock freed by a cancellation is available from
the next micro-batch on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import lifecycle
from mercato.operators.governance import audit_status_changes
from mercato.sources.sinks import table_exists, append_batch
from mercato.sources.tables import Tables
from mercato.streaming.sources import run_available

STAGES = ("1-create", "2-pay", "3-cancel")


class OrderState:
    """Order state: raw tables under ``base_root`` plus changes under ``state_root``.

    With ``before``, only the changes of earlier batches and stages count.
    """

    def __init__(self, spark: SparkSession, base_root: str, state_root: str, before: str | None = None):
        self.before = before
        self.spark = spark
        self.base = Tables(spark, base_root)
        self.root = state_root.rstrip("/")

    def changes(self, name: str, like: DataFrame | None = None) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if not table_exists(self.spark, path):
            return None
        df = self.spark.read.parquet(path)
        if self.before is not None:
            df = df.where(F.col("batch_id") < self.before)
        return df.select(*like.columns) if like is not None else df

    def _with_changes(self, base: DataFrame, name: str) -> DataFrame:
        delta = self.changes(name, base)
        return base if delta is None else base.unionByName(delta)

    def orders(self) -> DataFrame:
        orders = self._with_changes(self.base.sales_order, "sales_order")
        status = self.changes("order_status")
        if status is None:
            return orders
        latest = status.groupBy("order_id").agg(
            F.max_by("status", F.struct("batch_id", "request_seq")).alias("_new_status"))
        return orders.join(latest, "order_id", "left").withColumn(
            "status", F.coalesce("_new_status", "status")).drop("_new_status")

    def items(self) -> DataFrame:
        return self._with_changes(self.base.order_item, "order_item")

    def movements(self) -> DataFrame:
        return self._with_changes(self.base.stock_movement, "stock_movement")

    def payments(self) -> DataFrame:
        return self._with_changes(self.base.payment, "payment")

    def keys(self) -> DataFrame:
        return self._with_changes(self.base.idempotency_key, "idempotency_key")

    def products(self) -> DataFrame:
        """Raw stock adjusted by the movements written since (raw stock already holds the raw log)."""
        delta = self.changes("stock_movement", self.base.stock_movement)
        products = self.base.product
        if delta is None:
            return products
        net = delta.dropDuplicates(["movement_id"]).groupBy("product_id").agg(F.sum(
            F.when(F.col("movement_type") == "IN", F.col("quantity")).otherwise(-F.col("quantity"))).alias("_net"))
        return products.join(net, "product_id", "left").withColumn(
            "stock_quantity", (F.col("stock_quantity") + F.coalesce(F.col("_net"), F.lit(0))).cast("int")).drop("_net")


def apply_commands(batch: DataFrame, batch_id: int, base_root: str, state_root: str) -> None:
    """Apply one micro-batch of commands: creations, then payments, then cancellations."""
    spark = batch.sparkSession
    root = state_root.rstrip("/")
    batch = batch.checkpoint(eager=True)

    def put(name: str, df: DataFrame | None, stage: str) -> None:
        if df is not None:
            append_batch(df, f"{root}/{name}", f"{batch_id:012d}-{stage}")

    def state_at(stage: str) -> OrderState:
        return OrderState(spark, base_root, state_root, before=f"{batch_id:012d}-{stage}")

    state = state_at(STAGES[0])
    created = lifecycle.create_orders_idempotent(batch, state.base.shopper, state.products(), state.keys(),
                                                 state.orders(), state.items(), state.movements())
    decisions = created.decisions
    put("decisions", decisions.select("request_seq", F.lit("CREATE").alias("command_type"), "outcome",
                                      "error_code", "order_id"), STAGES[0])
    for name, df in (("sales_order", created.orders), ("order_item", created.items),
                     ("stock_movement", created.movements), ("idempotency_key", created.keys),
                     ("outbox_event", created.outbox), ("order_status_history", created.history),
                     ("order_audit", audit_status_changes(created.history, created.orders))):
        put(name, df, STAGES[0])

    state = state_at(STAGES[1])
    paid = lifecycle.register_payments(batch, state.orders(), state.items(), state.payments())
    pay_decisions = paid.decisions
    put("decisions", pay_decisions.select("request_seq", F.lit("PAY").alias("command_type"), "outcome",
                                          "error_code", "order_id"), STAGES[1])
    accepted = paid.payments.join(pay_decisions.filter(F.col("outcome") == "ACCEPTED").select("order_id").distinct(),
                                  "order_id", "left_semi")
    put("payment", accepted, STAGES[1])
    put("order_status_history", paid.history, STAGES[1])
    put("order_audit", audit_status_changes(paid.settlements, state.orders()), STAGES[1])
    put("order_status", pay_decisions.filter(F.col("outcome") == "ACCEPTED").select(
        "order_id", F.col("status_after").alias("status"), "request_seq"), STAGES[1])

    state = state_at(STAGES[2])
    cancelled = lifecycle.cancel_orders(batch, state.orders(), state.items(), state.products(), state.movements())
    cancel_decisions = cancelled.decisions.checkpoint(eager=True)
    put("decisions", cancel_decisions.select("request_seq", F.lit("CANCEL").alias("command_type"), "outcome",
                                             "error_code", "order_id"), STAGES[2])
    put("order_status", cancel_decisions.filter(F.col("outcome") == "CANCELLED").select(
        "order_id", F.lit("CANCELLED").alias("status"), "request_seq"), STAGES[2])
    for name, df in (("stock_movement", cancelled.movements), ("order_status_history", cancelled.history),
                     ("outbox_event", cancelled.outbox),
                     ("order_audit", audit_status_changes(cancelled.history, state.orders()))):
        put(name, df, STAGES[2])


def run_order_commands(commands: DataFrame, base_root: str, state_root: str, checkpoint: str) -> None:
    """Process the command log stream until it is drained."""
    run_available(commands.writeStream.foreachBatch(
        lambda batch, batch_id: apply_commands(batch, batch_id, base_root, state_root)), checkpoint)


def read_decisions(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(f"{state_root.rstrip('/')}/decisions").select(
        "request_seq", "command_type", "outcome", "error_code", "order_id")
