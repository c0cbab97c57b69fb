"""Mixing documents so that each domain gets its target share of the tokens.

A naive Bayes classifier, learnt from a table of labelled documents, says to
what degree each document belongs to each domain.  Least squares then finds a
reading rate per document so that the expected tokens of every domain match
the targets.  Everything runs as Spark expressions and aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.text import words
from mercato.session import checkpoint_root

WORD_BUCKETS = 4096
# Rates are written to the checkpoint folder after so many steps, so that their expression stays short.
STEPS_AT_ONCE = 6


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).alias("bucket")


def _word_weights(docs: DataFrame, labelled: DataFrame, domains: list[str], sample: int) -> tuple[DataFrame, list[float]]:
    """Log probability of each word bucket in each domain (w0, w1, ...), and the log shares of the domains."""
    known = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("domain").alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` ids and short names, so the join needs no shuffle of the texts.
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    counts = (texts.select("domain", F.explode(words(F.col("text"))).alias("word"))
              .groupBy(_bucket(F.col("word"))).agg(*[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)])
              .checkpoint())
    totals = counts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(domains))]).first()
    everything = docs.sparkSession.range(WORD_BUCKETS).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    weights = everything.select("bucket", *[
        F.log((F.coalesce(f"n{i}", F.lit(0)) + 0.5) / (total + 0.5 * WORD_BUCKETS)).alias(f"w{i}")
        for i, total in enumerate(totals)])
    return weights, [math.log((n + 1) / (sum(totals) + len(domains))) for n in totals]


def domain_memberships(docs: DataFrame, labelled: DataFrame, domains: list[str], sample: int = 20_000,
                       evidence: int = 30) -> DataFrame:
    """The probability that each document belongs to each of ``domains``: ``doc_id``, ``tokens``, ``p0``, ``p1``, ...

    ``labelled`` holds ``doc_id`` and ``domain``; the classifier learns from at
    most ``sample`` of its rows, spread evenly by a hash.  ``evidence`` bounds
    the number of words that count as independent, which keeps memberships
    soft in long texts.  A document without words gets the domains' shares.
    Rows with equal ``doc_id`` are one document.
    """
    weights, shares = _word_weights(docs, labelled, domains, sample)
    numbers = range(len(domains))
    # One row per bucket: a fixed size.
    read = (docs.select("doc_id", F.explode_outer(words(F.col("text"))).alias("word"))
            .select("doc_id", "word", _bucket(F.col("word"))).join(F.broadcast(weights), "bucket", "left")
            .groupBy("doc_id").agg(F.count("word").alias("tokens"), *[
                F.sum(F.when(F.col("word").isNotNull(), F.col(f"w{i}")).otherwise(0.0)).alias(f"w{i}") for i in numbers]))
    scale = F.least(F.lit(1.0), evidence / F.greatest("tokens", F.lit(1)))
    logs = read.select("doc_id", "tokens", *[(shares[i] + F.col(f"w{i}") * scale).alias(f"w{i}") for i in numbers])
    top = F.greatest(*[f"w{i}" for i in numbers]) if len(domains) > 1 else F.col("w0")
    raised = logs.select("doc_id", "tokens", *[F.exp(F.col(f"w{i}") - top).alias(f"e{i}") for i in numbers])
    total = sum((F.col(f"e{i}") for i in numbers), F.lit(0.0))
    return raised.select("doc_id", "tokens", *[(F.col(f"e{i}") / total).alias(f"p{i}") for i in numbers])


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 0.0,
                 tolerance: float = 1e-3, steps: int = 60) -> DataFrame:
    """How often to read each document so that the domains' expected tokens match ``targets``.

    Returns one row per ``doc_id``: ``tokens``, a membership ``in_<domain>``
    for each domain, ``rate`` and ``copies``.  ``targets`` gives each domain's
    share.  The total is the smallest at which no domain has to shrink, so
    that nothing is thrown away.  Rates never fall below ``least_rate``.
    ``copies`` rounds the rate up or down by a hash of ``doc_id``, so that it
    is right on average.  The search is projected gradient descent; it stops
    when all domains are within ``tolerance`` of their targets, or after
    ``steps`` steps, when the targets can't be met exactly.
    """
    checkpoint_root(docs.sparkSession)
    domains = sorted(targets)
    numbers = range(len(domains))
    found = domain_memberships(docs, labelled, domains).withColumn("rate", F.lit(1.0)).checkpoint()

    def expected(rate: Column) -> list[float]:
        sums = [F.sum(F.col("tokens") * rate * F.col(f"p{i}")) for i in numbers]
        return [x or 0.0 for x in found.agg(*sums).first()]

    present = expected(F.lit(1.0))
    whole = sum(targets.values())
    size = max(have * whole / targets[d] for have, d in zip(present, domains))
    wanted = [size * targets[d] / whole for d in domains]
    # Memberships sum to 1, so dividing by a domain's own tokens makes a step of length 1 safe.
    rate, now = F.col("rate"), present
    for step in range(1, steps + 1):
        off = [(have - want) / base if base else 0.0 for have, want, base in zip(now, wanted, present)]
        if max(abs(have - want) / want if want and base else 0.0 for have, want, base in zip(now, wanted, present)) <= tolerance:
            break
        rate = F.greatest(F.lit(float(least_rate)), rate - sum((F.col(f"p{i}") * off[i] for i in numbers), F.lit(0.0)))
        if step % STEPS_AT_ONCE == 0:
            found, rate = found.withColumn("rate", rate).checkpoint(), F.col("rate")
        now = expected(rate)
    chance = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return (found.select("doc_id", "tokens", *[F.col(f"p{i}").alias(f"in_{d}") for i, d in enumerate(domains)], rate.alias("rate"))
            .withColumn("copies", F.floor(F.col("rate") + chance)))
