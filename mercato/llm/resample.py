"""Draw the documents that look most like a target text collection, at random but in proportion to their likeness.

Every hashed word run has a gain, the logarithm of how much likelier it is in
the target than in the corpus.  A document's weight is the sum of its gains.
Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, each in proportion to ``exp(weight / 1000)``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.numbering import numbered
from mercato.llm.text import ascii_words
from mercato.session import work_path

BUCKETS = 10000
# Rank error of the quantile sketch, as a share of the rows, is one over this.
SKETCH_ACCURACY = 10000
# A bracket of at most this many rows is sorted in one task.
SORTED_ROWS = 100_000


def features(text: bytes | None, longest_run: int = 1) -> Iterable[bytes]:
    """All runs of 1 to ``longest_run`` words of a text, joined by one blank."""
    words = ascii_words(text)
    if longest_run == 1:
        return words
    return [b" ".join(words[at:at + length]) for length in range(1, longest_run + 1) for at in range(len(words) - length + 1)]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest_run: int = 1) -> DataFrame:
    """How many features of all texts fall into each bucket: ``bucket``, ``n``.  Empty buckets have no row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            seen = Counter()
            for text in batch.column(0):
                seen.update(features(text.as_py(), longest_run))
            for feature, n in seen.items():
                totals[crc32(feature) % buckets] += n
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest_run: int = 1) -> np.ndarray:
    """The gain of each bucket, in thousandths; the array has ``buckets`` numbers, whatever the size of the corpus."""
    everywhere = corpus.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    both = (everywhere.join(bucket_counts(corpus, buckets, longest_run).withColumnRenamed("n", "s"), "bucket", "left")
            .join(bucket_counts(target, buckets, longest_run).withColumnRenamed("n", "t"), "bucket", "left").fillna(0))
    rows = both.select("bucket", "s", "t").toPandas().sort_values("bucket")
    s, t = rows.s.to_numpy(np.float64), rows.t.to_numpy(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, longest_run: int = 1) -> DataFrame:
    """The number of features of each document and the sum of their gains: ``doc_id``, ``n_features``, ``n_words``, ``weight``."""
    class Gain(dict):
        """Gains of the features met so far."""

        def __missing__(self, feature: bytes) -> int:
            self[feature] = gain = int(gains[crc32(feature) % len(gains)])
            return gain

    names = ["doc_id", "n_features", "n_words", "weight"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gain, rows = Gain(), []
            for text in batch.column("text"):
                found = features(text.as_py(), longest_run)
                words = len(found) if longest_run == 1 else len(ascii_words(text.as_py()))
                rows.append((len(found), words, sum(map(gain.__getitem__, found))))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=names)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(weigh, ", ".join(f"{name} bigint" for name in names))


def gumbel_noise(seed: int) -> Column:
    """Noise in thousandths that depends on the seed and ``doc_id`` alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def nth_largest(rows: DataFrame, column: str, n: int) -> tuple[int, int]:
    """The ``n``-th largest whole number of a column without nulls, and how many rows are above it.

    A quantile sketch proposes a bracket around it.  Exact counts of the rows
    above, on and between its ends prove the bracket or widen it, and only
    what lies between is looked at again.  Once that is small, it is sorted.
    ``rows`` must have ``n`` rows or more, and are read once for each bracket.
    """
    value, above, inside = F.col(column), 0, rows
    size, margin = rows.count(), 2 / SKETCH_ACCURACY
    first = True
    while first or size > SORTED_ROWS:
        first = False
        share = 1 - (n - above - 0.5) / size
        low, high = inside.agg(
            F.min(value) if share <= margin else F.percentile_approx(value, share - margin, SKETCH_ACCURACY),
            F.max(value) if share >= 1 - margin else F.percentile_approx(value, share + margin, SKETCH_ACCURACY)).first()
        over, on_high, between, on_low = inside.agg(
            F.count_if(value > high), F.count_if(value == high), F.count_if((value < high) & (value > low)),
            F.count_if((value == low) & (value < high))).first()
        place = n - above
        if not over < place <= over + on_high + between + on_low:
            margin, first = margin * 4, True
        elif place <= over + on_high:
            return high, above + over
        elif place > over + on_high + between:
            return low, above + over + on_high + between
        else:
            above, size, inside = above + over + on_high, between, inside.where((value < high) & (value > low))
            margin = 2 / SKETCH_ACCURACY
    ordered = inside.groupBy(value.alias("value")).count().orderBy(F.desc("value")).collect()
    for row in ordered:
        if above + row["count"] >= n:
            return row["value"], above
        above += row["count"]
    raise ValueError(f"fewer than {n} rows")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
                      buckets: int = BUCKETS, longest_run: int = 1) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more: those that resemble ``target`` most, with noise.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for
    every row of ``docs``.  The drawn have ranks from 1 by falling score, then
    rising ``doc_id`` (null last); the others have none.  A null or empty text
    has no features and weight 0.  Repeated rows are documents of their own
    with equal scores.  An empty target leaves all gains to the corpus counts.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    path = work_path(spark, "importance-scores")
    gains = bucket_gains(docs, target, buckets, longest_run)
    scored = weighed(docs, gains, longest_run).withColumn("score", F.col("weight") + gumbel_noise(seed))
    # Ties go to the smaller doc_id, so it counts backwards; null is behind all.
    scored.withColumn("turn", F.coalesce(-F.col("doc_id"), F.lit(-2**63))).write.parquet(path)
    scored = spark.read.parquet(path)
    fit = scored.where(F.col("n_words") >= least_words)
    wanted = percent * fit.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    none = F.lit(None).cast("bigint").alias("rank")
    if not wanted:
        return scored.select(*columns, none)
    score, above = nth_largest(fit, "score", wanted)
    turn, _ = nth_largest(fit.where(F.col("score") == score), "turn", wanted - above)
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > score) | (F.col("score") == score) & (F.col("turn") >= turn))
    ranked = numbered(scored.where(drawn), [F.desc("score"), F.desc("turn")]).withColumn("rank", F.col("index") + 1)
    # Copies of the last document drawn may be one too many.
    ranks = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return ranked.select(*columns, ranks).union(scored.where(~drawn).select(*columns, none))
