"""Prepares a text corpus for training: five stages, each over all that the one
before has kept.

A stage takes (spark, docs, folder of the tables) and returns a DataFrame. All
but the last return the columns of the documents table.
"""
from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import jobs, line_templates, perplexity_filter, simhash, toxicity
from orchard.session import checkpoint, scratch_path
from orchard.sources.tables import table


#: Rows that go to Python at once. Texts are long, and stages follow each other in
#: the same executors.
BATCH_ROWS = 1_000


def in_small_batches(stage: Callable) -> Callable:
    """Sets the session to small batches, which hold when the stage's result is read."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity classifier rejects."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < jobs.TOXIC_FROM)


@in_small_batches
def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out short and repetitive documents and those of unusual perplexity."""
    model = perplexity_filter.fit(docs)
    return docs.filter(perplexity_filter.verdict(F.col("text"), F.col("lang"), model, spark)["kept"])


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that an earlier document has too, and updates the length."""
    left = line_templates.drop_recurring_lines(docs).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long"))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest
    id, of several with this id the one whose text has the smallest hash. Unlike
    texts all stay, even if they share an id or have none."""
    groups = simhash.near_duplicates(docs)
    own = F.col("id").eqNullSafe(F.col("group_id"))
    rows = groups.filter(own).groupBy("root", "id", "text_hash").agg(F.count("*").alias("n"))
    firsts = checkpoint(rows.groupBy("root", "id").agg(F.min(F.struct("text_hash", "n")).alias("first"))
                        .select("id", "first.*"))
    left = docs.join(firsts, docs["doc_id"].eqNullSafe(firsts["id"])
                     & (F.xxhash64(docs["text"]) == firsts["text_hash"]), "left_semi")
    repeated = not firsts.filter("n > 1").isEmpty()
    return left.dropDuplicates(["doc_id", "text"]) if repeated else left


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of the documents into training sequences."""
    return jobs.sequences_of(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor_quality),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def discard(spark: SparkSession, path: str) -> None:
    """Deletes a table that this run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table. What a stage returns is written
    to the shared folder and read again by the next, after which it is deleted."""
    docs, before = table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            discard(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
