"""Idempotency keys of the command log as a stream: each creation request is labelled by its key's record.

Only keys that are still alive stay in the stream's state.  The state answers
for them without reading anything; a key that the state doesn't know is looked
up in the key table, where every key stays that was ever stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from mercato.operators.lifecycle import KEY_TTL_HOURS
from mercato.sources.sinks import append_batch, table_exists
from mercato.streaming.sources import expiring_state, run_available

KEY = ["tenant_id", "idempotency_key"]
RECORD = "request_seq bigint, created_at timestamp_ntz, expires_at timestamp_ntz, request_hash binary"
REQUEST = "request_seq bigint, tenant_id bigint, idempotency_key string, requested_at timestamp_ntz, request_hash binary"
FIRST = "first_seq bigint, first_at timestamp_ntz, first_expires timestamp_ntz, first_hash binary"
LABELLED_BY = Row(*[column.split()[0] for column in f"{REQUEST}, {FIRST}".split(", ")])
KEY_TABLE = f"tenant_id bigint, idempotency_key string, {RECORD}"


class FirstRequests(StatefulProcessor):
    """Adds to each request the first request of its key, which stays in the state for a fixed time."""

    def __init__(self, lifetime: dt.timedelta, kept_for: dt.timedelta):
        self.lifetime = lifetime
        self.kept_ms = int(kept_for.total_seconds() * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", RECORD, self.kept_ms)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        first = tuple(self.first.get()) if self.first.exists() else None
        for row in sorted(rows, key=lambda r: r.request_seq):
            if first is None:
                first = (row.request_seq, row.requested_at, row.requested_at + self.lifetime, row.request_hash)
                self.first.update(first)
            yield LABELLED_BY(row.request_seq, key[0], key[1], row.requested_at, row.request_hash, *first)

    def close(self) -> None:
        pass


def label_requests(batch: DataFrame, batch_id: int, stored: DataFrame | None, out_root: str) -> None:
    """Label one micro-batch of requests that carry the first request of their key.

    Writes ``labels``, the new ``keys`` and ``reused``: the records of keys
    that had left the state, or had never been in it, when they came again.
    A batch reads only what earlier ones wrote, so it can be repeated.
    """
    spark, root = batch.sparkSession, out_root.rstrip("/")
    batch = batch.persist()

    def earlier(name: str, schema: str) -> DataFrame:
        path = f"{root}/{name}"
        if not table_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")

    unknown = batch.where("request_seq = first_seq").select(
        *KEY, "first_seq", F.struct(F.col("first_seq").alias("request_seq"), F.col("first_at").alias("created_at"),
                                    F.col("first_expires").alias("expires_at"), F.col("first_hash").alias("request_hash"))
        .alias("own")).dropDuplicates([*KEY, "first_seq"])
    records = earlier("keys", KEY_TABLE)
    if stored is not None:
        records = records.unionByName(stored.select(
            F.col("tenant_id").cast("bigint").alias("tenant_id"), "idempotency_key", F.lit(None).cast("bigint").alias("request_seq"),
            "created_at", "expires_at", "request_hash"))
    # The record created last decides.
    record = F.struct("created_at", "expires_at", "request_hash", "request_seq")
    known = (records.join(unknown.select(*KEY).distinct(), KEY, "left_semi").groupBy(*KEY).agg(F.max(record).alias("record")))
    found = unknown.join(known, KEY, "left").persist()
    append_batch(found.where("record is null").select(*KEY, "own.*"), f"{root}/keys", str(batch_id))
    reused = found.where("record is not null").select(*KEY, "first_seq", "record.*")
    append_batch(reused, f"{root}/reused", str(batch_id))

    columns = [*KEY, "first_seq", F.struct("request_seq", "expires_at", "request_hash").alias("record")]
    before = earlier("reused", f"tenant_id bigint, idempotency_key string, first_seq bigint, {RECORD}")
    in_state = F.struct(F.col("first_seq").alias("request_seq"), F.col("first_expires").alias("expires_at"),
                        F.col("first_hash").alias("request_hash"))
    decided = batch.join(before.unionByName(reused).select(*columns), [*KEY, "first_seq"], "left").withColumn(
        "record", F.coalesce("record", in_state))
    label = (F.when(F.col("request_seq").eqNullSafe(F.col("record.request_seq")), "NEW")
             .when(F.col("record.expires_at") <= F.col("requested_at"), "EXPIRED")
             .when(F.col("record.request_hash") == F.col("request_hash"), "REPLAY").otherwise("CONFLICT"))
    append_batch(decided.select("request_seq", *KEY, "requested_at", label.alias("label")), f"{root}/labels", str(batch_id))
    found.unpersist()
    batch.unpersist()


def run_key_labels(commands: DataFrame, stored: DataFrame | None, out_root: str, checkpoint: str,
                   lifetime: dt.timedelta = dt.timedelta(hours=KEY_TTL_HOURS), kept_for: dt.timedelta | None = None) -> None:
    """Label the creation requests of a command stream NEW, REPLAY, CONFLICT or EXPIRED; requests without a key are left out.

    ``stored`` holds the keys stored before the stream began.  A key is alive
    for ``lifetime`` after its first request and stays in the state for
    ``kept_for`` of the clock's time (an hour more than its lifetime).  Requests
    of one key are expected in the order of the log; repeated rows get the
    label of the first.
    """
    requests = commands.where("command_type = 'CREATE' and idempotency_key is not null").select(
        "request_seq", F.col("tenant_id").cast("bigint").alias("tenant_id"), "idempotency_key", "requested_at", "request_hash")
    processor = FirstRequests(lifetime, kept_for or lifetime + dt.timedelta(hours=1))
    joined = requests.groupBy(*KEY).transformWithState(processor, f"{REQUEST}, {FIRST}", "Append", "ProcessingTime")
    with expiring_state(commands.sparkSession):
        run_available(joined.writeStream.outputMode("append").foreachBatch(
            lambda batch, batch_id: label_requests(batch, batch_id, stored, out_root)), checkpoint)


def read_labels(spark: SparkSession, out_root: str) -> DataFrame:
    """The label of every distinct request with a key."""
    schema = "request_seq bigint, tenant_id bigint, idempotency_key string, requested_at timestamp_ntz, label string"
    path = f"{out_root.rstrip('/')}/labels"
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id").dropDuplicates(["request_seq"])


def key_reuse(labels: DataFrame) -> DataFrame:
    """Keys that clients sent again, with how often each was a retry, a clash or too late."""
    def times(label: str):
        return F.count_if(F.col("label") == label)

    return labels.where("label != 'NEW'").groupBy(*KEY).agg(
        times("REPLAY").alias("replays"), times("CONFLICT").alias("conflicts"), times("EXPIRED").alias("expired"),
        F.max("requested_at").alias("last_requested_at"))
