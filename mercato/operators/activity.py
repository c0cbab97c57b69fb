"""Distinct customers over any range of days, from one small summary for each day and tenant.

A summary is a HyperLogLog sketch: summaries of several days merge into one
that counts a customer once, so no range needs the orders again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import is_recognized, tenant_or_default

# 2^14 registers: a standard error below 1%, so estimates stay within 5% even over many windows.
SKETCH_SIZE = 14


def daily_customer_summaries(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One sketch of the buying customers per day and tenant: ``snapshot_date``, ``tenant_id``, ``customers``."""
    bought = orders.where(is_recognized()).join(items.select("order_id"), "order_id", "left_semi")
    return bought.groupBy(F.to_date("order_date").alias("snapshot_date"), tenant_or_default("tenant_id").alias("tenant_id")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"))


def estimate(sketch: Column) -> Column:
    return F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("bigint")


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct customers per tenant from ``first`` to ``last``, both included."""
    return (summaries.where(F.col("snapshot_date").between(F.lit(first), F.lit(last))).groupBy("tenant_id")
            .agg(F.hll_union_agg("customers").alias("all")).select("tenant_id", estimate(F.col("all")).alias("customers_estimate")))


def rolling_customers(summaries: DataFrame, first: dt.date, last: dt.date, windows: Sequence[int] = (7, 30, 90, 365)) -> DataFrame:
    """Estimated distinct customers per tenant over the last days up to every day; windows without customers have no row.

    Merging the same day twice changes nothing, so a window of any length is
    the union of two spans whose length is a power of two.  The spans of one
    length come from those of half the length.
    """
    earliest = first - dt.timedelta(days=max(windows) - 1)
    stored = summaries.where(F.col("snapshot_date").between(F.lit(earliest), F.lit(last)))
    calendar = summaries.select("tenant_id").distinct().select(
        "tenant_id", F.explode(F.sequence(F.lit(earliest), F.lit(last))).alias("snapshot_date"))
    days = calendar.join(stored, ["tenant_id", "snapshot_date"], "left").withColumnRenamed("customers", "span_1")
    by_day = Window.partitionBy("tenant_id").orderBy("snapshot_date")

    def merged(span: int, back: int) -> Column:
        """The union of a span that ends today and one that ended ``back`` days ago."""
        now, then = F.col(f"span_{span}"), F.lag(f"span_{span}", back).over(by_day)
        return F.coalesce(F.hll_union(now, then), now, then)

    span = 1
    while span * 2 <= max(windows):
        days = days.withColumn(f"span_{span * 2}", merged(span, span))
        span *= 2
    counted = []
    for length in windows:
        span = 2 ** (length.bit_length() - 1)
        union = merged(span, length - span) if length > span else F.col(f"span_{span}")
        days = days.withColumn(f"last_{length}", F.when(union.isNotNull(), estimate(union)))
        counted.append(F.struct(F.lit(length).alias("window_days"), F.col(f"last_{length}").alias("customers_estimate")))
    return (days.where(F.col("snapshot_date") >= F.lit(first)).select("tenant_id", "snapshot_date", F.inline(F.array(*counted)))
            .where("customers_estimate is not null"))
