"""Outbox relay that offers refused events again after growing waits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.sinks import append_batch, batch_path, table_exists
from mercato.streaming.sources import run_available

EVENT = ("event_id string, tenant_id bigint, event_type string, aggregate_type string, aggregate_id string, payload string, "
         "occurred_at timestamp_ntz, retry_count int")
OUTCOME = "event_id string, outcome string, retry_count int, last_offered_at timestamp_ntz"
FIRST_WAIT_MINUTES = 10


def next_offer():
    """An event's next turn: the wait doubles with each refused offer."""
    minutes = (FIRST_WAIT_MINUTES * F.pow(F.lit(2.0), F.col("retry_count") - 1)).cast("int")
    return F.timestamp_add("MINUTE", minutes, F.col("offered_at"))


def offer_events(events: DataFrame, deliver: Callable[[DataFrame], DataFrame], clock: dt.datetime | None,
                 max_tries: int) -> tuple[DataFrame, DataFrame]:
    """Offer every event whose turn has come, again and again while refusals come due: (all offers, those still waiting).

    ``events`` has ``due_at``.  Every offer adds one to ``retry_count`` and is
    made at its due time, so it doesn't matter when the events are looked at.
    """
    columns = events.columns
    offers, later = [], []
    ready = events
    for _ in range(max_tries):
        if clock is not None:
            later.append(ready.where(F.col("due_at") > F.lit(clock)))
            ready = ready.where(F.col("due_at") <= F.lit(clock))
        tried = deliver(ready.withColumn("offered_at", F.col("due_at")).withColumn("retry_count", F.col("retry_count") + 1)).checkpoint()
        if tried.isEmpty():
            break
        offers.append(tried)
        ready = tried.where(~F.col("accepted") & (F.col("retry_count") < max_tries)).withColumn("due_at", next_offer()).select(*columns)
    none = events.limit(0)
    made = none.withColumn("offered_at", F.col("due_at")).withColumn("accepted", F.lit(False))
    for part in offers:
        made = made.unionByName(part)
    for part in later:
        none = none.unionByName(part)
    return made, none


def run_outbox_retries(outbox: DataFrame, deliver: Callable[[DataFrame], DataFrame], out_root: str, checkpoint: str,
                       clock: dt.datetime | None = None, max_tries: int = 10) -> None:
    """Deliver pending events at least once; offer refused ones again, up to ``max_tries`` offers in all.

    ``deliver`` takes the events of one round with ``offered_at`` and returns
    them with ``accepted``.  An event is offered when it occurred, then 10
    minutes after the first refusal, 20 after the second, and so on.  Offers
    due after ``clock`` wait for a later batch; without a clock all waits are
    taken as over, as when a log of the past is replayed.

    Writes ``deliveries``, ``exhausted`` (events given up), ``outcomes`` and
    ``waiting``, one folder for each micro-batch.  A batch starts from what the
    one before it left waiting, so it can be repeated after a restart, and a
    restart forgets neither events nor tries.
    """
    root = out_root.rstrip("/")
    pending = outbox.where("processed_at is null").dropDuplicates(["event_id"]).select(
        "event_id", F.col("tenant_id").cast("bigint").alias("tenant_id"), "event_type", "aggregate_type", "aggregate_id", "payload",
        "occurred_at", F.greatest("retry_count", F.lit(0)).alias("retry_count"), F.col("retry_count").alias("stored_count"))

    def relay(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, str(batch_id)
        batch = batch.persist()
        events = batch.where(F.col("retry_count") < max_tries).drop("stored_count").withColumn("due_at", F.col("occurred_at"))
        before = batch_path(f"{root}/waiting", str(batch_id - 1))
        if batch_id and table_exists(spark, before):
            events = events.unionByName(spark.read.schema(f"{EVENT}, due_at timestamp_ntz").parquet(before))
        offers, waiting = offer_events(events, deliver, clock, max_tries)
        ended = offers.where(F.col("accepted") | (F.col("retry_count") >= max_tries))
        outcome = F.when(F.col("accepted"), "DELIVERED").otherwise("EXHAUSTED").alias("outcome")
        spent = batch.where(F.col("retry_count") >= max_tries)
        append_batch(offers.where("accepted").drop("due_at", "accepted"), f"{root}/deliveries", name)
        append_batch(ended.where("not accepted").select(*spent.drop("stored_count").columns).unionByName(spent.drop("stored_count")),
                     f"{root}/exhausted", name)
        append_batch(ended.select("event_id", outcome, "retry_count", F.col("offered_at").alias("last_offered_at")).unionByName(
            spent.select("event_id", F.lit("EXHAUSTED").alias("outcome"), F.col("stored_count").alias("retry_count"),
                         F.lit(None).cast("timestamp_ntz").alias("last_offered_at"))), f"{root}/outcomes", name)
        append_batch(waiting, f"{root}/waiting", name)
        batch.unpersist()

    run_available(pending.writeStream.foreachBatch(relay), checkpoint)


def read_retry_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    """How each event ended, with its tries and its last offer; events that still wait are left out."""
    return spark.read.schema(OUTCOME).parquet(f"{out_root.rstrip('/')}/outcomes").drop("batch_id")
