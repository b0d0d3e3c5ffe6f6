"""Deal documents into shards that each hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and ranked; the rank as
a fraction of the source's size orders all rows, so every stretch of that order
holds each source in proportion.  Each source begins at an offset of its own,
a seeded hash, so that many sources of few rows spread over the whole order.
Equal cuts of the order are the shards; row counts differ by one at most.

Defined results: a NULL source is a source of its own, a NULL text has no
bytes, a NULL doc_id is hashed like any other value.  Repeated rows are dealt
one by one.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.llm.hashed_order import SLICES, hash_slice, running_total
from creditpulse.llm.selection import fresh_name
from creditpulse.operators.common import reusable

ROW_BYTES = 8


def assign_shards(docs: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """doc_id, size, text_crc32, shard (0..shards-1) and slot (gapless from 0 within the shard)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(1).cast("long").alias("one"))
    rows = reusable(rows.withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")))
    ranked = running_total(rows, ["source"], hash_slice(F.col("shuffled")), ["shuffled", "doc_id"], "one")
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 32) / 2.0**32
    spread = ranked.select("doc_id", "size", "text_crc32", "shuffled", "one", "source",
                           ((F.col("before") + offset) / F.col("group_total")).alias("fraction"))
    placed = running_total(spread, [], F.floor(F.col("fraction") * SLICES), ["fraction", "source", "shuffled", "doc_id"], "one")
    shard = F.expr(f"before * {shards} div group_total")
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("before") - F.expr(f"(shard * group_total + {shards - 1}) div {shards}")).alias("slot"))


def sharded_documents(docs: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """The documents, with all their columns, and their shard and slot.

    Rows that repeat a doc_id stay together in the first one's place.  A row
    without doc_id goes to a shard by its text's hash and has no slot.
    """
    dealt = assign_shards(docs.where("doc_id IS NOT NULL"), shards, seed)
    kept = docs.drop("shard", "slot")
    dealt_id, place = fresh_name(kept, "dealt_id"), fresh_name(kept, "place")
    places = dealt.groupBy(F.col("doc_id").alias(dealt_id)).agg(F.min(F.struct("shard", "slot")).alias(place))
    by_text = F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int")
    return kept.join(places, kept["doc_id"] == F.col(dealt_id), "left").select(
        *kept.columns, F.coalesce(f"{place}.shard", by_text).alias("shard"), F.col(f"{place}.slot").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
