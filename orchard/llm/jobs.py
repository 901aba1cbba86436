"""Jobs over the tables of a text corpus.

Each takes the folder of the tables and, where it needs one, the folder of the
tokenizer files, by default that in the environment variable TOKENIZER_DIR.
"""
from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import (filter_audit, language_model, licence_scan, line_templates, packing, perplexity_filter,
                         sampled_pieces, simhash, token_counts, toxicity, url_rules, vector_graph)
from orchard.sources.tables import table

TOXIC_FROM = 0.3
CONTEXT_TOKENS, SEQUENCE_TOKENS = 2048, 4096
END_ID = 2
#: Which pages may be read: host, path and verdict.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """Deals rows out by their id, the same way in every table."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that other documents hold too."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = _fold(4) == 2
    model = toxicity.train(docs.filter(~held_out), labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of them."""
    docs = table(spark, root, "documents")
    scored = language_model.score_texts(docs, learn=_fold(7) != 2)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or contains."""
    docs = table(spark, root, "documents")
    return docs.select("doc_id", licence_scan.licences(F.col("text")).alias("licences"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = table(spark, root, "documents")
    model = perplexity_filter.fit(docs)
    judged = docs.select("doc_id", perplexity_filter.verdict(F.col("text"), F.col("lang"), model, spark).alias("v"))
    return judged.select("doc_id", "v.*")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return vector_graph.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of its near duplicates."""
    groups = simhash.near_duplicates(table(spark, root, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("group_id").alias("component_id"))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows a context."""
    text = F.coalesce("text", F.lit(""))
    path = _tokenizer("word_bpe_49k.json", tokenizers)
    counted = table(spark, root, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return sequences_of(table(spark, root, "documents"), tokenizers)


def sequences_of(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Packs `docs` and gives a checksum for the token ids of each piece."""
    path = _tokenizer("word_bpe_49k.json", tokenizers)
    pieces = packing.pack_documents(docs, path, END_ID, SEQUENCE_TOKENS)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def sampled_segmentations(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether it spells the text."""
    path = _tokenizer("piece_bpe_32k.model", tokenizers)
    docs = table(spark, root, "documents")
    cut = docs.select("doc_id", sampled_pieces.encode_sampled(F.col("text"), F.col("doc_id"), path).alias("cut"))
    return cut.select("doc_id", F.col("cut.ids").alias("piece_ids"), (F.octet_length("cut.ids") / 4).cast("int").alias("n_pieces"), "cut.lossless")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The site rule that decides on every page's address, and its verdict."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge(table(spark, root, "pages"), rules)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each quality filter removes from every source, in every order of the filters."""
    return filter_audit.audit(table(spark, root, "documents"), table(spark, root, "labels"), F.col("source"))
