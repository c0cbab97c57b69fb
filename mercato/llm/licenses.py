"""License scan: signature rules find the licenses, notices and license texts that documents name."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.license_rules import NAME, NAMES, SURENESS, Rule, all_rules
from mercato.llm.text import ascii_words

FOUND = "array<struct<label:string,level:int,start:bigint,end:bigint,score:double>>"


def outermost(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Leave out each match that lies inside one of a higher level, or inside a longer one of its own level.

    A match is ``(start, end, level, label)``.  One pass over the matches by
    start: a match lies inside an earlier one if that ends no sooner.
    """
    kept, reach = [], {}
    for start, end, level, label in sorted(set(found), key=lambda f: (f[0], -f[1], -f[2], f[3])):
        inside = any(far >= end for other, (far, _) in reach.items() if other > level)
        far, widest = reach.get(level, (-1, None))
        if not inside and (far < end or widest == (start, end)):
            kept.append((start, end, level, label))
        if end > far:
            reach[level] = (end, (start, end))
    return kept


class Scanner:
    """Finds the matches of all rules in one text at a time."""

    def __init__(self, rules: list[Rule]):
        self.rules = [(rule, frozenset(w.encode() for w in rule.required), re.compile(f" (?=({rule.pattern}) )".encode()))
                      for rule in rules]
        self.keywords = frozenset().union(*(required for _, required, _ in self.rules))

    def __call__(self, words: list[bytes]) -> list[tuple[int, int, int, str]]:
        """Matches as ``(start, end, level, label)`` in words, the end exclusive."""
        present = self.keywords.intersection(words)
        rules = [(rule, pattern) for rule, required, pattern in self.rules if required <= present]
        if not rules:
            return []
        text, found = b" " + b" ".join(words) + b" ", []
        for rule, pattern in rules:
            word = at = 0
            for match in pattern.finditer(text):
                word += text.count(b" ", at, match.start())
                at = match.start()
                found.append((word, word + match[1].count(b" ") + 1, rule.level, rule.label))
        return outermost(found)


def license_mentions(docs: DataFrame, names: dict[str, str] = NAMES) -> DataFrame:
    """The licenses that each document names: ``doc_id``, ``n_words`` and ``found``.

    Words are runs of letters and digits, A-Z in lower case; every character
    beyond ASCII belongs to a word.  ``found`` lists the matches by start:
    ``label``, ``level``, ``start`` and ``end`` in words from 0 (end exclusive)
    and ``score``, how sure the rule is.  Of two matches, one inside the other,
    the one of the higher level counts, then the longer one.  ``names`` (phrase
    to label) are of the highest level, so every place of theirs is listed.

    A null or empty text has no words and no matches.  Every row of ``docs``
    gives one row; other columns are ignored.
    """
    rules = all_rules(names)
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("found", pa.list_(pa.struct([
        ("label", pa.string()), ("level", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text"):
                words = ascii_words(text.as_py())
                counts.append(len(words))
                found.append([{"label": label, "level": level, "start": start, "end": end, "score": SURENESS[level]}
                              for start, end, level, label in scanner(words)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()),
                                              pa.array(found, schema.field("found").type)], schema=schema)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"doc_id bigint, n_words bigint, found {FOUND}")


def always_counted(found: str = "found"):
    """The matches of names that always count."""
    return F.filter(found, lambda f: f["level"] == NAME)
