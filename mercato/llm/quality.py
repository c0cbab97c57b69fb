"""A quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics (shares of capitals,
symbols and short words, variety of words and so on).  Each class has a mean and
a covariance, shrunk towards its diagonal.  The score compares the two normal
densities; their Cholesky factors are computed once and shipped with the scorer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_statistics(text: Column) -> Column:
    """Transformed statistics of a text as an array of doubles; every text has them, null and empty ones too."""
    text = F.coalesce(text, F.lit(""))
    size = F.char_length(text).cast("double")

    # The added amounts keep texts of a few words near the usual values.
    def share(pattern: str) -> Column:
        return F.log(F.regexp_count(text, F.lit(pattern)) / (size + 50) + 0.002)

    def of_words(parts: Column) -> Column:
        count = F.size(parts).cast("double")
        short = F.size(F.filter(parts, lambda part: F.char_length(part) <= 3))
        return F.array(F.log((size + 60) / (count + 10)),
                       F.log(F.size(F.array_distinct(parts)) + 10.0) / F.log(count + 10),
                       F.log((short + 4.0) / (count + 10)))

    # A list of one element, so that the text is split only once.
    split_once = F.array(F.split(F.trim(text), r"\s+"))
    return F.concat(
        F.array(F.log(size + 100), share(r"\p{Lu}"), share(r"[^\p{L}\p{M}\p{N}\s.,;:'’()=+@/_\"-]"), share(r"[.,;:]")),
        F.element_at(F.transform(split_once, of_words), 1))


STATISTICS = 7


@dataclass
class QuadraticDiscriminant:
    """Class means, Cholesky factors of the class covariances, and log priors, for the classes 0 and 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    priors: list[float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        if not self.factors:
            return np.full(len(rows), self.priors[0])
        logs = []
        for mean, factor, prior in zip(self.means, self.factors, self.priors):
            scaled = np.linalg.solve(factor, (rows - mean).T)
            logs.append(prior - 0.5 * (scaled**2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_quality(statistics: DataFrame, labels: DataFrame, shrinkage: float = 0.05) -> QuadraticDiscriminant:
    """Fit on all rows of ``statistics`` (doc_id, stats) that ``labels`` (doc_id, quality 0 or 1) marks.

    The means and covariances are sums that Spark adds up; only they reach
    the driver.  If a class has fewer than two rows, every score is the share
    of class 1 among the labels (0.5 without labels).
    """
    known = labels.select("doc_id", "quality").where("quality in (0, 1)").distinct()
    rows = statistics.join(known, "doc_id").select("quality", *[F.col("stats")[i].alias(f"s{i}") for i in range(STATISTICS)])
    pairs = [(i, j) for i in range(STATISTICS) for j in range(i + 1)]
    sums = {row["quality"]: row for row in rows.groupBy("quality").agg(
        F.count("*").alias("n"), *[F.avg(f"s{i}").alias(f"m{i}") for i in range(STATISTICS)],
        *[F.covar_pop(f"s{i}", f"s{j}").alias(f"c{i}_{j}") for i, j in pairs]).collect()}
    counts = [sums[c]["n"] if c in sums else 0 for c in (0, 1)]
    if min(counts) < 2:
        return QuadraticDiscriminant([], [], [counts[1] / sum(counts) if sum(counts) else 0.5])
    means, factors = [], []
    for c in (0, 1):
        means.append(np.array([sums[c][f"m{i}"] for i in range(STATISTICS)]))
        spread = np.zeros((STATISTICS, STATISTICS))
        for i, j in pairs:
            spread[i, j] = spread[j, i] = sums[c][f"c{i}_{j}"]
        diagonal = np.diag(np.diag(spread) + 1e-3)
        factors.append(np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * diagonal + 1e-6 * np.eye(STATISTICS)))
    return QuadraticDiscriminant(means, factors, [float(np.log(n / sum(counts))) for n in counts])


def quality_score(model: QuadraticDiscriminant, statistics: Column) -> Column:
    """The probability (0 to 1) that the text behind ``statistics`` is good."""

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(stats.to_list())) if len(stats) else [], dtype=float)

    return score(statistics)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    The model learns from the labelled documents that are not held out, and
    from nothing but their texts.  Other columns are ignored.
    """
    rows = docs.select("doc_id", document_statistics(F.col("text")).alias("stats")).checkpoint()
    model = fit_quality(rows.where(~held_out(F.col("doc_id"))), labels)
    return (rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(model, F.col("stats")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    rows = docs.select("doc_id", document_statistics(F.col("text")).alias("stats")).where(~held_out(F.col("doc_id")))
    model = fit_quality(rows, labels)
    return docs.where(quality_score(model, document_statistics(F.col("text"))) >= threshold)
