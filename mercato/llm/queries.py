"""Jobs over a folder of corpus tables; each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.chat_repair import repaired_conversations
from mercato.llm.decontaminate import contaminated
from mercato.llm.licenses import always_counted, license_mentions
from mercato.llm.line_windows import without_repeated_lines
from mercato.llm.manifest import FIELDS, folded, hash_tree, leaf_hash
from mercato.llm.mixing import mixing_rates
from mercato.llm.ngram_join import similar_documents
from mercato.llm.personal_data import personal_data
from mercato.llm.quality import score_quality
from mercato.llm.resample import importance_sample
from mercato.llm.vector_links import linked_vectors
from mercato.llm.warc import read_archives, write_archives
from mercato.session import work_path

# Shares of the training tokens by language.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def labelled_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document that people have reviewed: ``doc_id``, ``domain``."""
    languages = _table(spark, root, "documents").select("doc_id", F.col("lang").alias("domain"))
    return languages.join(_table(spark, root, "labels").select("doc_id").distinct(), "doc_id")


def ngram_links(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of similar documents of every document."""
    return similar_documents(_table(spark, root, "documents")).select("doc_id", "class_id", "n_links")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the three-line windows that an earlier document has."""
    return without_repeated_lines(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out labels."""
    return score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Reading rate of every document that brings the languages to their target shares."""
    return mixing_rates(_table(spark, root, "documents"), labelled_languages(spark, root), LANGUAGE_TARGETS)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain half of a benchmark item or more."""
    return contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with its roles repaired, as training text."""
    return repaired_conversations(_table(spark, root, "conversations"))


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Link count and linked set of every vector."""
    return linked_vectors(_table(spark, root, "embeddings"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    ``base_sha256`` is a digest of the places of e-mail and IP addresses, card
    and phone numbers.  ``spans`` lists the places of all kinds, ``scores``
    the score of each.
    """
    counted = ("email", "ip", "card", "phone")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = F.col("spans")
    base = F.filter(found, lambda s: s["kind"].isin(*counted))

    def count(kind: str):
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(_table(spark, root, "documents")).select(
        "doc_id", *[count(kind) for kind in counted], F.sha2(places(base), 256).alias("base_sha256"),
        places(found).alias("spans"), F.col("spans.score").alias("scores"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read the archives back, and list their records."""
    index = write_archives(_table(spark, root, "pages"), work_path(spark, "archives"), "2026-12-31T00:00:00Z")
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names, with the places of the four names that always count."""
    base = always_counted("found")
    starts = F.transform(base, lambda f: f["start"])

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    return license_mentions(_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["score"])), F.lit(0.0)).alias("score"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The proof of every document in the corpus's hash tree, tried on a copy in which a third of the texts is altered.

    The altered copy has the capitals A-Z of some texts in lower case.
    ``verified`` tells whether the copy's document still leads to the root.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    docs = _table(spark, root, "documents").select(*FIELDS).withColumn("copied", F.when(altered, leaf_hash(text=lowered)))
    siblings = F.array_join(F.flatten(F.transform("path", lambda step: F.array(step["left"], step["right"]))), "")
    copied = folded(F.coalesce("copied", "leaf"), F.col("path"))
    return (hash_tree(docs, "copied").select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                                             copied.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return importance_sample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
