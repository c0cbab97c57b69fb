"""From raw documents to a training corpus: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the documents that the stage before it kept,
and the folder of the other tables.  Its result is written and read again
before the next stage, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.decontaminate import without_benchmark
from mercato.llm.line_windows import without_repeated_lines
from mercato.llm.mixing import mixing_rates
from mercato.llm.ngram_join import similar_documents
from mercato.llm.quality import keep_good
from mercato.llm.queries import LANGUAGE_TARGETS, labelled_languages
from mercato.session import work_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of three lines that an earlier document has."""
    return without_repeated_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar ones: that with the smallest ``doc_id``.  Repeated rows go, too."""
    found = similar_documents(docs)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id", "content").distinct().alias("kept")
    digest = F.md5(F.coalesce("d.text", F.lit("")))
    same = F.col("d.doc_id").eqNullSafe(F.col("kept.doc_id")) & (digest == F.col("kept.content"))
    row = F.row_number().over(Window.partitionBy("kept.doc_id", "kept.content").orderBy(F.lit(1)))
    return (docs.alias("d").join(kept, same).select(F.struct("d.*").alias("doc"), row.alias("row"))
            .where("row = 1").select("doc.*"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents repeated so that the languages have their target shares.

    Each document has ``mix_copies`` rows, numbered from 1 in ``mix_copy``, and
    ``mix_rate``, the rate that the copies follow.  Every document stays once
    at least.  Columns of these names from an earlier mix are replaced.
    """
    docs = docs.drop("mix_rate", "mix_copies", "mix_copy")
    rates = mixing_rates(docs, labelled_languages(spark, sf_dir), LANGUAGE_TARGETS, least_rate=1.0).alias("mix")
    return (docs.alias("d").join(rates, F.col("d.doc_id").eqNullSafe(F.col("mix.doc_id")))
            .select("d.*", F.col("mix.rate").alias("mix_rate"), F.col("mix.copies").alias("mix_copies"))
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix_copies").cast("long")))))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing to target weights", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
