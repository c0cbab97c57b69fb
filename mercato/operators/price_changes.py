"""One list price at any time from overlapping price versions, and what each change did to sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import MONEY, is_recognized, line_total
from mercato.operators.orders import distinct_lines

DAY_SECONDS = 86400


def price_timeline(history: DataFrame) -> DataFrame:
    """The periods in which one version of a product's price counts: ``product_id``, ``starts_at``, ``ends_at``, its id and price.

    Where versions overlap, the one that began last counts, then the highest
    id.  A period without an end has a null ``ends_at``.  Versions that end
    before they begin never count.  The versions of a product are cut at every
    time at which one of them begins or ends; each cut looks only at its own
    product's versions, of which there are few.
    """
    versions = history.dropDuplicates().where("valid_to is null or valid_to > valid_from").select(
        "product_id", "price_history_id", "price", "valid_from", "valid_to")
    cuts = versions.select("product_id", F.explode(F.array("valid_from", "valid_to")).alias("starts_at")).where("starts_at is not null").distinct()
    by_time = Window.partitionBy("product_id").orderBy("starts_at")
    pieces = cuts.withColumn("ends_at", F.lead("starts_at").over(by_time))
    covers = (F.col("v.product_id") == F.col("p.product_id")) & (F.col("valid_from") <= F.col("starts_at")) & (
        F.col("valid_to").isNull() | (F.col("starts_at") < F.col("valid_to")))
    decided = pieces.alias("p").join(versions.alias("v"), covers).groupBy("p.product_id", "starts_at", "ends_at").agg(
        F.max(F.struct("valid_from", "price_history_id", "price")).alias("version"))
    # Neighbouring pieces of one version are one period.
    begins = ~(F.lag("ends_at").over(by_time).eqNullSafe(F.col("starts_at"))
               & (F.lag("version.price_history_id").over(by_time) == F.col("version.price_history_id")))
    period = F.sum(F.coalesce(begins, F.lit(True)).cast("int")).over(by_time)
    return (decided.withColumn("period", period).groupBy("product_id", "period")
            .agg(F.min("starts_at").alias("starts_at"), F.max_by("ends_at", "starts_at").alias("ends_at"), F.first("version").alias("version"))
            .select("product_id", "starts_at", "ends_at", "version.price_history_id", "version.price"))


def price_change_effect(timeline: DataFrame, orders: DataFrame, items: DataFrame, first: dt.datetime, last: dt.datetime,
                        days: int = 30) -> DataFrame:
    """Units and revenue of a product in the ``days`` days before and after each change of its list price.

    A change is a time at which one period of the timeline ends and the next
    begins with another price.  Only changes whose two windows lie between
    ``first`` and ``last`` count.  Sales are matched with changes by product and
    spans of ``days`` days, so a line meets only changes near its own time.
    """
    length = days * DAY_SECONDS
    by_time = Window.partitionBy("product_id").orderBy("starts_at")
    t = F.col("changed_at")
    span = dt.timedelta(days=days)
    changes = (timeline.withColumn("old_price", F.when(F.lag("ends_at").over(by_time) == F.col("starts_at"), F.lag("price").over(by_time)))
               .where("old_price != price").select("product_id", F.col("starts_at").alias("changed_at"), "old_price",
                                                   F.col("price").alias("new_price"))
               .where((t >= F.lit(first + span)) & (t <= F.lit(last - span))))

    def bucket(time):
        return F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / length)

    sales = (distinct_lines(items).join(orders.where(is_recognized()).select("order_id", "order_date"), "order_id")
             .select("product_id", "order_date", "quantity", line_total().alias("revenue"), bucket("order_date").alias("bucket")))
    near = changes.withColumn("bucket", F.explode(F.sequence(bucket("changed_at") - 1, bucket("changed_at") + 1)))
    window = F.make_dt_interval(F.lit(days))
    met = near.join(sales, ["product_id", "bucket"]).where((F.col("order_date") >= t - window) & (F.col("order_date") < t + window))

    def total(column: str, after: bool):
        return F.sum(F.when((F.col("order_date") >= t) == F.lit(after), F.col(column)))

    sums = met.groupBy("product_id", "changed_at").agg(total("quantity", False).alias("ub"), total("quantity", True).alias("ua"),
                                                       total("revenue", False).alias("rb"), total("revenue", True).alias("ra"))
    return changes.join(sums, ["product_id", "changed_at"], "left").select(
        "product_id", "changed_at", "old_price", "new_price",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for c, name in (("ub", "units_before"), ("ua", "units_after"))],
        *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(name) for c, name in (("rb", "revenue_before"), ("ra", "revenue_after"))])
