"""Entry points of the corpus operators: each takes (spark, table_folder) and works on whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.llm import (decontamination, fingerprints, jaccard_join, language_id, lexical_search, mixture,
                             repeated_bytes, repeated_windows, secret_scan, sentence_pieces, sharding, token_counts)
from creditpulse.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_WEIGHTS = {"domain": {"prose": 0.9, "table": 0.1}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def layout(text: str = "text") -> Column:
    """A document's domain: text laid out in columns, or prose."""
    return F.when(F.contains(text, F.lit(" | ")), "table").otherwise("prose")


def with_mixture_columns(docs: DataFrame) -> DataFrame:
    """The documents with the domain and the word count that the mixture needs."""
    return docs.withColumns({"domain": layout(), "words": F.regexp_count("text", F.lit(WORD))})


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, up to single changed words."""
    benchmark = spark.read.parquet(table_path(base_dir, "benchmark"))
    return decontamination.find_overlaps(documents(spark, base_dir), benchmark)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts and places of pattern finds and of strings that look random."""
    return secret_scan.secret_digest(secret_scan.find_secrets(documents(spark, base_dir)))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = documents(spark, base_dir)
    predicted = language_id.predict(docs, language_id.train(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their five-word shingles."""
    return jaccard_join.similar_documents(documents(spark, base_dir))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of its edited text and of the next document."""
    return fingerprints.compare_edited(documents(spark, base_dir))


def documents_without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps when 100-byte strings that start earlier in the corpus are removed."""
    return repeated_bytes.kept_digest(repeated_bytes.remove_repeated_bytes(documents(spark, base_dir)))


def documents_without_repeated_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps when 20-word windows that start earlier in the corpus are removed."""
    return repeated_windows.kept_digest(repeated_windows.remove_repeated_windows(documents(spark, base_dir)))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents chosen to meet the target language weights, with the epochs each is taken."""
    plan = mixture.MixturePlan(level_weights=LEVEL_WEIGHTS)
    return mixture.mix_documents(with_mixture_columns(documents(spark, base_dir)), plan, "words")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard of 24 and its slot there; row counts differ by one at most."""
    dealt = sharding.assign_shards(documents(spark, base_dir))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded with the sentencepiece model of the tokenizer folder and decoded again."""
    model = token_counts.load_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentence_pieces.encoding_digest(documents(spark, base_dir), model)


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their terms."""
    return lexical_search.rank_documents(documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))
