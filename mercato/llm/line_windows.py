"""Removing passages that repeat line by line.

Every three consecutive lines form a window.  The first document in which a
window occurs keeps it; the lines that later occurrences cover are removed.
Overlapping windows merge by themselves, since a line goes once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import checkpoint_root


def repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """The line numbers (from 0) that each document loses: ``doc_id``, ``text_key``, ``removed``.

    "First" means the smallest ``doc_id``, then the smallest position.  Lines
    are compared without surrounding blanks; windows of blank lines alone are
    ignored.  A window that overlaps its own first occurrence loses only the
    lines beyond it.  Rows equal in ``doc_id`` and ``text`` are one document.
    Documents that lose nothing, such as those with fewer lines than a
    window, have no row.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.trim(line))
    first_to_last = F.sequence(F.lit(0), F.size("lines") - window)

    def hashed(at):
        inside = [F.element_at("lines", at + 1 + step) for step in range(window)]
        # Two hashes: one of 64 bits would confuse windows in the largest corpora.
        return F.when(F.concat(*inside) != "", F.struct(
            F.xxhash64(*inside).alias("a"), F.hash(*reversed(inside)).alias("b"), at.alias("at")))

    windows = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), lines.alias("lines"))
        .where(F.size("lines") >= window)
        .select("doc_id", "text_key", F.explode(F.transform(first_to_last, hashed)).alias("w"))
        .where("w is not null").select("doc_id", "text_key", "w.*"))
    place = F.struct("doc_id", "text_key", "at")
    firsts = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    same_doc = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    start = F.when(same_doc, F.greatest("at", F.col("first.at") + window)).otherwise(F.col("at"))
    return (
        windows.join(firsts, ["a", "b"]).where(~same_doc | (F.col("at") > F.col("first.at")))
        .groupBy("doc_id", "text_key")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence(start, F.col("at") + window - 1)))).alias("removed")))


def without_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """The documents with their repeated lines removed; all columns stay, and ``n_chars`` follows the text if present.

    Documents of which no line is left go.  Null and empty texts stay as they are.
    """
    checkpoint_root(docs.sparkSession)
    removed = repeated_lines(docs, window).alias("gone")
    same = F.col("d.doc_id").eqNullSafe(F.col("gone.doc_id")) & (F.xxhash64("d.text") == F.col("gone.text_key"))
    lines = F.split("d.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone.removed"))
    text = F.when(F.col("gone.removed").isNull(), F.col("d.text")).otherwise(
        F.array_join(F.transform(kept, lambda at: F.element_at(lines, at + 1)), "\n"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return (docs.alias("d").join(removed, same, "left")
            .where(F.col("gone.removed").isNull() | (F.size(lines) > F.size("gone.removed")))
            .select(*[new.get(name, F.col(f"d.`{name}`")).alias(name) for name in docs.columns]))
