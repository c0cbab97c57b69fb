"""Sharing out limited resources among requests in their order, many requests at a time.

A request claims amounts of one or more resources and gets all of them or
nothing.  Handling one request after the other would put every request for a
best seller into one task.  Rounds of running sums settle most of them at once:

* a request that fits even if every earlier open request is granted, is granted;
* a request that doesn't fit even if they are all refused, is refused.

Each round settles the earliest open request at least.  What is left when few
requests are open is settled in one ordered pass.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import checkpoint_root

# Request numbers whose running sums one task computes.
BLOCK_REQUESTS = 1 << 16
# Claims that one ordered pass settles.
FEW_CLAIMS = 50_000


def sums_before(claims: DataFrame, *columns: str) -> DataFrame:
    """Add ``<column>_before`` for each column: its sum over earlier requests for the same resource.

    Blocks of request numbers are summed first, so that a resource that many
    requests claim spreads over many tasks.
    """
    claims = claims.withColumn("block", F.floor(F.col("request_seq") / BLOCK_REQUESTS))
    earlier_blocks = Window.partitionBy("resource").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = claims.groupBy("resource", "block").agg(*[F.sum(c).alias(c) for c in columns]).select(
        "resource", "block", *[F.coalesce(F.sum(c).over(earlier_blocks), F.lit(0)).alias(f"{c}_offset") for c in columns])
    in_block = Window.partitionBy("resource", "block").orderBy("request_seq").rowsBetween(Window.unboundedPreceding, -1)
    summed = claims.select("*", *[F.coalesce(F.sum(c).over(in_block), F.lit(0)).alias(f"{c}_before") for c in columns])
    return (summed.join(offsets, ["resource", "block"])
            .withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"{c}_offset") for c in columns})
            .drop("block", *[f"{c}_offset" for c in columns]))


def _granted_in_order(claims: pd.DataFrame) -> pd.DataFrame:
    """Settle requests one by one; ``available`` already lacks what earlier rounds granted."""
    taken: dict[str, int] = defaultdict(int)
    granted = []
    rows = claims.sort_values("request_seq")[["request_seq", "resource", "amount", "available"]]
    for seq, wanted in groupby(rows.itertuples(index=False), key=lambda r: r.request_seq):
        wanted = list(wanted)
        if all(r.amount <= r.available - taken[r.resource] for r in wanted):
            granted.append(seq)
            for r in wanted:
                taken[r.resource] += r.amount
    return pd.DataFrame({"request_seq": granted}, dtype="int64")


def granted_requests(claims: DataFrame, few: int = FEW_CLAIMS) -> DataFrame:
    """The ``request_seq`` of every request whose claims all fit what earlier granted requests left.

    ``claims`` has ``request_seq``, ``resource``, ``amount`` (above 0) and
    ``available``, the amount of the resource before any request; a request
    claims a resource once at most.
    """
    checkpoint_root(claims.sparkSession)
    is_open = F.col("state") == "open"
    of_request = Window.partitionBy("request_seq")
    columns = ["request_seq", "resource", "amount", "available", "state"]
    rows = claims.withColumn("state", F.lit("open")).select(columns).checkpoint()
    settled = []
    while True:
        # What the last round granted leaves the stock of the requests after it.
        sums = sums_before(rows.withColumns({"open": F.when(is_open, F.col("amount")).otherwise(0),
                                             "granted": F.when(is_open, 0).otherwise(F.col("amount"))}), "open", "granted")
        left = sums.where(is_open).withColumn("available", F.col("available") - F.col("granted_before"))
        if rows.where(is_open).count() <= few:
            last = left.select(columns).groupBy().applyInPandas(_granted_in_order, "request_seq long")
            return reduce(DataFrame.union, settled, last)
        fits = F.min(F.col("amount") <= F.col("available") - F.col("open_before")).over(of_request)
        may_fit = F.min(F.col("amount") <= F.col("available")).over(of_request)
        rows = (left.select("request_seq", "resource", "amount", "available",
                            F.when(fits, "granted").when(may_fit, "open").alias("state"))
                .where("state is not null").checkpoint())
        settled.append(rows.where("state = 'granted'").select("request_seq").distinct())
