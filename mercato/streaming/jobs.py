"""Streaming jobs: stock levels, outbox relay and daily sales snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import MONEY, RECOGNIZED_STATUSES, tenant_or_default
from mercato.sources.sinks import append_batch, replace_partitions
from mercato.streaming.sources import run_available


# --------------------------------------------------------------------------
# Stock movement totals.

def stock_levels(movements: DataFrame) -> DataFrame:
    """Running IN/OUT totals per product over distinct movements (late ones count fully).

    Deduplication keeps every seen movement id in state: there is no
    watermark because late movements must still count.  Use a disk-backed
    state store (RocksDB) for large logs.
    """
    return (
        movements.dropDuplicates(["movement_id"])
        .groupBy("product_id")
        .agg(
            F.sum(F.when(F.col("movement_type") == "IN", F.col("quantity")).otherwise(0)).cast("bigint")
            .alias("in_quantity"),
            F.sum(F.when(F.col("movement_type") == "OUT", F.col("quantity")).otherwise(0)).cast("bigint")
            .alias("out_quantity"),
            F.count(F.lit(1)).alias("movements"),
            F.max("occurred_at").alias("last_occurred_at"),
        )
        .withColumn("net_change", F.col("in_quantity") - F.col("out_quantity"))
        .select("product_id", "in_quantity", "out_quantity", "net_change", "movements", "last_occurred_at")
    )


def run_stock_levels(movements: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the totals table current: each batch rewrites it whole (one row per product)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    run_available(stock_levels(movements).writeStream.outputMode("complete").foreachBatch(write), checkpoint)


# --------------------------------------------------------------------------
# Outbox relay.

def run_outbox_relay(outbox: DataFrame, out_root: str, checkpoint: str, max_tries: int = 10) -> None:
    """Deliver pending events at least once and record one outcome per event.

    Writes ``deliveries`` (the sink), ``outcomes`` and ``exhausted`` under
    ``out_root``, one folder per micro-batch: a batch replayed after a
    restart rewrites its own folders.  Events already processed are skipped;
    events with ``max_tries`` or more tries are set aside as EXHAUSTED.
    """
    root = out_root.rstrip("/")
    pending = outbox.filter(F.col("processed_at").isNull()).dropDuplicates(["event_id"]).select(
        "event_id", F.col("tenant_id").cast("bigint").alias("tenant_id"), "event_type", "aggregate_id", "payload",
        F.when(F.col("retry_count") < max_tries, "DELIVERED").otherwise("EXHAUSTED").alias("outcome"))

    def relay(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        bid = str(batch_id)
        append_batch(batch.filter(F.col("outcome") == "DELIVERED").drop("outcome"), f"{root}/deliveries", bid)
        append_batch(batch.filter(F.col("outcome") == "EXHAUSTED").drop("outcome"), f"{root}/exhausted", bid)
        append_batch(batch, f"{root}/outcomes", bid)
        batch.unpersist()

    run_available(pending.writeStream.foreachBatch(relay), checkpoint)


def read_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root.rstrip('/')}/outcomes").dropDuplicates(["event_id"]).select(
        "event_id", "tenant_id", "event_type", "aggregate_id", "payload", "outcome")


# --------------------------------------------------------------------------
# Daily sales snapshot.

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status", "discount_amount", "notes", "tenant_id")
ITEM_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "unit_price")

ORDER_FACTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_day", T.DateType()),
    T.StructField("tenant_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("discount_amount", MONEY),
    T.StructField("gross", T.DecimalType(38, 4)),
    T.StructField("units", T.LongType()),
    T.StructField("line_count", T.LongType()),
])
def run_daily_sales(orders: DataFrame, items: DataFrame, snapshot_path: str, bronze_root: str,
                    checkpoint: str) -> None:
    """Keep the daily snapshot current from the order and line streams.

    1. Lines are deduplicated by ``order_item_id`` (state keyed by line id)
       and appended, distinct, to an intermediate table.
    2. Orders and the distinct lines are aggregated per order in streaming
       state (one row per order: its fields and running line totals).  Every
       order a micro-batch changes emits its facts into a table partitioned
       by order day.
    3. The (day, tenant) partitions of those orders are recomputed from the
       facts of their days only, the latest version of each order winning.

    Late orders or lines update their own day; nothing is dropped for
    lateness, and the work of a micro-batch grows with the days it touches,
    not with the history.
    """
    spark = orders.sparkSession
    root = bronze_root.rstrip("/")
    ckpt = checkpoint.rstrip("/")
    lines_path, facts_path = f"{root}/distinct_lines", f"{root}/order_facts"

    def keep_lines(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, lines_path, str(batch_id))

    distinct = items.select(*ITEM_COLUMNS).dropDuplicates(["order_item_id"])
    run_available(distinct.writeStream.foreachBatch(keep_lines), f"{ckpt}/lines")
    if not _exists(spark, lines_path):
        empty = spark.createDataFrame([], items.select(*ITEM_COLUMNS).schema)
        append_batch(empty, lines_path, "empty")

    line_stream = spark.readStream.schema(
        spark.read.parquet(lines_path).select(*ITEM_COLUMNS).schema).parquet(lines_path)
    common = [F.col("order_id").cast("bigint").alias("order_id")]
    o = orders.select(F.lit("o").alias("kind"), *common, F.to_date("order_date").alias("order_day"),
                      tenant_or_default("tenant_id").alias("tenant_id"), "customer_id", "status", "discount_amount",
                      F.lit(None).cast("int").alias("quantity"), F.lit(None).cast(MONEY).alias("unit_price"),
                      # The version that arrives last wins; within a micro-batch, the later step of an order's life.
                      F.struct(F.current_timestamp().alias("arrived"),
                               F.coalesce(F.array_position(F.lit(["PENDING", "PAID", "SHIPPED", "CANCELLED"]), F.col("status")),
                                          F.lit(0)).alias("step")).alias("version"))
    i = line_stream.select(F.lit("i").alias("kind"), *common, F.lit(None).cast("date").alias("order_day"),
                           F.lit(None).cast("bigint").alias("tenant_id"), F.lit(None).cast("bigint").alias("customer_id"),
                           F.lit(None).cast("string").alias("status"), F.lit(None).cast(MONEY).alias("discount_amount"),
                           "quantity", "unit_price",
                           F.lit(None).cast("struct<arrived:timestamp,step:bigint>").alias("version"))
    # Keyed state, one row per order, kept by a streaming aggregation on the
    # JVM: the order's own fields (orders are unique by id) and its running
    # line totals (lines are already distinct).
    is_line = F.col("kind") == "i"
    facts = (
        o.unionByName(i).groupBy("order_id").agg(
            F.max(F.when(F.col("kind") == "o", True)).alias("has_order"),
            *[F.max_by(name, "version").alias(name)
              for name in ("order_day", "tenant_id", "customer_id", "status", "discount_amount")],
            F.sum(F.when(is_line, F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"))).alias("gross"),
            F.sum(F.when(is_line, F.col("quantity"))).cast("bigint").alias("units"),
            F.count(F.when(is_line, True)).alias("line_count"))
    )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter(F.col("has_order") & (F.col("line_count") > 0)).select(
            *[F.col(f.name).cast(f.dataType) for f in ORDER_FACTS.fields]).cache()
        n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        # One file per order day: hash the day, then partition the output by it.
        batch.repartition(n, F.xxhash64("order_day")).write.mode("overwrite").partitionBy("order_day").parquet(
            f"{facts_path}/batch_id={batch_id}")
        days = [r.order_day for r in batch.select("order_day").distinct().collect()]
        touched_days = spark.createDataFrame([(d,) for d in days], "order_day date")
        # Only the touched day partitions of the facts table are read.
        current = (
            spark.read.schema(T.StructType([*ORDER_FACTS.fields, T.StructField("batch_id", T.LongType())])).parquet(facts_path).filter(F.col("order_day").isin(days))
            .groupBy("order_id").agg(F.max_by(F.struct(*[f.name for f in ORDER_FACTS.fields]),
                                              F.col("batch_id").cast("long")).alias("f"))
            .select("f.*")
        )
        rows = (
            current.filter(F.col("status").isin(*RECOGNIZED_STATUSES))
            .groupBy(F.col("order_day").alias("snapshot_date"), "tenant_id")
            .agg(
                F.sum("gross").cast(MONEY).alias("gross_revenue"),
                F.sum("discount_amount").cast(MONEY).alias("discount_amount"),
                (F.sum("gross") - F.sum("discount_amount")).cast(MONEY).alias("net_revenue"),
                F.count(F.lit(1)).alias("orders"),
                F.count_distinct("customer_id").alias("customers"),
                F.sum("units").cast("bigint").alias("units"),
            )
        )
        touched = current.select(F.col("order_day").alias("snapshot_date"), "tenant_id").distinct().join(
            F.broadcast(touched_days.withColumnRenamed("order_day", "snapshot_date")), "snapshot_date", "left_semi")
        replace_partitions(rows, snapshot_path, ("snapshot_date", "tenant_id"), touched)
        batch.unpersist()

    run_available(facts.writeStream.outputMode("update").foreachBatch(refresh), f"{ckpt}/facts")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def read_daily_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The snapshot's current rows; none while no order counts."""
    return spark.read.schema(
        "snapshot_date date, tenant_id bigint, gross_revenue decimal(19,4), discount_amount decimal(19,4), "
        "net_revenue decimal(19,4), orders bigint, customers bigint, units bigint").parquet(snapshot_path).select(
        "snapshot_date", "tenant_id", "gross_revenue", "discount_amount", "net_revenue", "orders", "customers", "units")
