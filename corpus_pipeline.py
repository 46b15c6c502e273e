"""From raw documents to padded training batches, one operator after another.

Each stage takes (spark, docs, folder) and returns the documents that the next one
reads; ``run`` writes every stage's result as Parquet before the next one starts, so
a stopped run repeats one stage at most and no stage recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdmlake.llm import packing, perplexity, pii, resampling, shingle_join
from cdmlake.session import new_run_dir


def draw_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn towards text that the labels call good."""
    drawn = resampling.resample(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return drawn.where("kept").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents within the repetition and length rules and their language's perplexity band."""
    return perplexity.judge(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return shingle_join.one_of_each(docs, shingle=5, similarity=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, its personal data replaced by the name of its kind."""
    return pii.redacted(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its place in a training batch."""
    return packing.pack(docs)


STAGES = [
    ("importance_resampling", draw_good_text),
    ("quality_rules", apply_quality_rules),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed documents."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
