"""Ready-made runs of the operators over a folder that holds the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmlake.llm import (
    bpe, embedding_neighbors, filter_audit, html_text, mixing, packing, perplexity, pii, resampling,
    shingle_join, toxicity, warc,
)
from cdmlake.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The padded length, batch and slot of every document in training batches with the least padding."""
    docs = table(spark, folder, "documents")
    return packing.pack(docs.select("doc_id", packing.words().alias("words")), length=F.col("words")).drop("words")


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a draw towards text known to be good keeps, with their weights."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return resampling.resample(docs, table(spark, folder, "labels")).select("doc_id", "log_weight", "kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, cards, phones, URLs and account numbers."""
    return pii.detect(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def perplexity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition, length and perplexity of every document, and whether the quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    return perplexity.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                         "n_repeat_words", "base_failed", "kept", "log_perplexity")


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, by its four-word shingles."""
    return shingle_join.components(table(spark, folder, "documents"), shingle=4, similarity=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a quarter of the labels, by a hash of the id, is held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    return toxicity.score(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rendered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract(table(spark, folder, "pages").select("page_id", "html")).select("page_id", "text")


def token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's BPE token ids and of the text they decode to.

    ``tokenizer`` is the path of a tokenizer file; by default word_bpe_49k.json in the
    folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), file.read())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    archive = new_run_dir(spark, "warc")
    return warc.read(warc.write(table(spark, folder, "pages"), archive), archive)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to near copies, its group, and whether it stands for the group."""
    return embedding_neighbors.near_duplicates(table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, step by step, in every order."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"),
                              filter_audit.text_failures(F.col("text")), copies="E", part=F.col("lang"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    size = F.regexp_count("text", F.lit(filter_audit.WORD))
    mixed = mixing.mix(table(spark, folder, "documents"), size, F.col("source"), weights=[5, 2, 1])
    return mixed.select("doc_id", "size", "source_size", F.col("source_target").alias("target"), (F.col("copies") * F.col("size")).alias("taken"))
