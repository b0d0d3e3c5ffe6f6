"""Prepare a text corpus for training: identify, deduplicate, decontaminate, mix and shard documents.

Each stage takes (spark, docs, table_folder) and returns the documents it
keeps, with their columns; its result is written as Parquet and read again as
the next stage's ``docs``.  The last stage adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditpulse.llm import decontamination, jaccard_join, language_id, mixture, sharding
from creditpulse.llm.queries import LEVEL_WEIGHTS, documents, with_mixture_columns
from creditpulse.llm.selection import select_ids
from creditpulse.operators.common import reusable
from creditpulse.sources.tables import table_path

SHARDS = 24
BATCH_BYTES = 8 << 20


def with_small_batches(spark: SparkSession) -> None:
    """Bound the batches of texts that tasks exchange with Python by their size, as texts differ much in length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text has letters, each with a language; the unlabelled get the one learned from the labelled."""
    with_small_batches(spark)
    return language_id.identified(docs, language_id.train(docs))


def keep_first_of_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least doc_id."""
    return jaccard_join.one_per_group(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontamination.without_overlaps(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def keep_mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that bring the corpus near its target weights, each taken once at most."""
    plan = mixture.MixturePlan(level_weights=LEVEL_WEIGHTS, budget_share=0.8, max_epochs=1)
    rows = with_mixture_columns(docs.select("doc_id", "text", "lang", "source"))
    return select_ids(docs, mixture.mix_documents(rows, plan, "words").select("doc_id"))


def deal_into_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with their shard and slot."""
    return sharding.sharded_documents(docs, SHARDS)


STAGES = [
    ("identify language", keep_identified),
    ("remove near copies", keep_first_of_group),
    ("remove benchmark overlaps", keep_uncontaminated),
    ("mix to target weights", keep_mixture),
    ("deal into shards", deal_into_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, base_dir)
    for _, stage in STAGES:
        docs = reusable(stage(spark, docs, base_dir))
    return docs
