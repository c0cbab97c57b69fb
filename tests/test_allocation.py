"""Limited resources are shared out as if requests came one by one, however many want the same one."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mercato.operators import allocation
from mercato.operators.allocation import granted_requests


@pytest.mark.parametrize("few", [0, 40])
def test_rounds_equal_one_by_one(spark, monkeypatch, few):
    monkeypatch.setattr(allocation, "BLOCK_REQUESTS", 16)
    rng = random.Random(few)
    stock = {"best seller": 300, "a": 5, "b": 12, "c": 0, "key": 1}
    # Made-up requests: all want the best seller, some of them another product, too.
    wanted = {seq: {"best seller": rng.randint(1, 9), **{r: rng.randint(1, 3) for r in rng.sample(["a", "b", "c", "key"], rng.choice([0, 0, 0, 1, 2]))}}
              for seq in rng.sample(range(1000), 300)}
    taken, want = defaultdict(int), set()
    for seq in sorted(wanted):
        if all(n <= stock[r] - taken[r] for r, n in wanted[seq].items()):
            want.add(seq)
            for r, n in wanted[seq].items():
                taken[r] += n
    claims = spark.createDataFrame([(seq, r, n, stock[r]) for seq, lines in wanted.items() for r, n in lines.items()],
                                   "request_seq long, resource string, amount long, available long")
    got = [r.request_seq for r in granted_requests(claims, few).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert granted_requests(claims.where(F.lit(False)), few).count() == 0


def test_sums_before_spread_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(allocation, "BLOCK_REQUESTS", 3)
    claims = spark.range(20).select(F.col("id").alias("request_seq"), F.lit("x").alias("resource"), F.lit(2).alias("n"))
    assert {r.request_seq: r.n_before for r in allocation.sums_before(claims, "n").collect()} == {i: 2 * i for i in range(20)}
