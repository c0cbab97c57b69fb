"""Importance sampling against a plain loop, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from mercato.llm import queries, resample


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs, target):
    buckets = lambda text: [zlib.crc32(w.encode()) % 10000 for w in words(text)]
    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([d[1] for d in docs], target))
    total_s, total_t = s.total() + 10000, t.total() + 10000
    rows = []
    for doc_id, text in docs:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in buckets(text))
        drawn = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        rows.append((doc_id, len(words(text)), weight, weight + noise))
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = [*range(1, 10 * len(fit) // 100 + 1)]
    return [(*row, rank) for row, rank in zip(fit, ranks + [None] * len(fit))] + [(*r, None) for r in rows if r[1] < 20]


def stored(spark, folder, docs, target):
    spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(target)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


RNG = np.random.default_rng(5)
VOCABULARY = [f"w{i}" for i in range(300)] + ["Ärger", "IT'S", "x-y"]
DOCS = [(i, " ".join(RNG.choice(VOCABULARY, RNG.integers(0, 60)))) for i in range(900)]
ODD = [(5000, None), (5001, ""), (3, DOCS[3][1]), (None, "w1 " * 40), (5002, "w2 " * 50000)]


@pytest.mark.parametrize("docs, target", [(DOCS + ODD, ["w1 w2 w3 ärger", None, "w1"]), (DOCS[:30], []), (ODD[:2], ["w1"]), ([], ["w1"])])
@pytest.mark.parametrize("sorted_rows", [100_000, 5])
def test_sample_equals_plain_loop(spark, tmp_path, monkeypatch, docs, target, sorted_rows):
    monkeypatch.setattr(resample, "SORTED_ROWS", sorted_rows)
    got = [tuple(row) for row in queries.target_sample(spark, stored(spark, tmp_path, docs, target)).collect()]
    assert sorted(got, key=str) == sorted(expected(docs, target), key=str)


@pytest.mark.parametrize("accuracy", [30, 1000])
def test_nth_largest_with_ties_and_a_coarse_sketch(spark, monkeypatch, accuracy):
    monkeypatch.setattr(resample, "SKETCH_ACCURACY", accuracy)
    monkeypatch.setattr(resample, "SORTED_ROWS", 10)
    values = [7] * 500 + [int(v) for v in RNG.integers(-1000, 1000, 700)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").cache()
    ordered = sorted(values, reverse=True)
    for n in (1, 300, 700, 1200):
        assert resample.nth_largest(rows, "v", n) == (ordered[n - 1], ordered.index(ordered[n - 1]))


def test_longer_runs():
    assert list(resample.features(b"A b, c", 2)) == [b"a", b"b", b"c", b"a b", b"b c"]
