"""Bottom-k fingerprints: the k least hashes of a document's five-word shingles.

Fingerprints of parts merge into the fingerprint of the whole, and two of them
estimate how alike the texts are, how much of one is in the other, and how many
distinct shingles a text has.  All of it is built from SQL expressions.

Defined results: words are separated by white space and compared in lower case.
A text of fewer than five words is one shingle; a NULL, empty or blank text has
none, an empty fingerprint, and is alike only to another such text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
MAX_BLOCKS = 1 << 16
BLOCK_ROWS = 256


def fingerprint(text: Column, size: int = SKETCH_SIZE) -> Column:
    """Ascending array of the least ``size`` distinct shingle hashes."""

    def least(words: Column) -> Column:
        # The words are a lambda's variable, so they are split once and not again for every shingle.
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
        return F.when(F.size(words) > 0, F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)) \
            .otherwise(F.array().cast("array<bigint>"))

    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", " "))
    words = F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))
    return F.get(F.transform(F.array(words), least), F.lit(0))


def merged(one: Column, other: Column, size: int = SKETCH_SIZE) -> Column:
    """Fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, size)


def resemblance(one: Column, other: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both texts; exact for texts with few shingles."""
    both = merged(one, other, size)
    common = F.size(F.array_intersect(both, F.array_intersect(one, other)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def containment(one: Column, other: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    common = resemblance(one, other, size) * distinct_shingles(merged(one, other, size), size)
    return F.when(F.size(one) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(one, size)))


def as_text(sketch: Column) -> Column:
    return F.array_join(F.transform(sketch, F.hex), " ")


def with_next_document(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``next_text``: the text of the next document by descending doc_id; the first follows the last.

    Documents meet in blocks of neighbouring ids.  The first document of a
    block also visits the block above it, whose last document it follows.  The
    table of blocks has at most ``MAX_BLOCKS`` rows.  A NULL doc_id counts as
    the smallest; rows with equal ids follow each other in the order of their
    text hashes.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    low, high, count = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high = (low or 0) - 1, high or 0
    width = max(-(-(high - low + 1) // MAX_BLOCKS), (high - low + 1) * BLOCK_ROWS // max(count, 1), 1)
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(low))) \
        .withColumn("block", F.expr(f"(place - ({low})) div {width}"))
    by_block = Window.orderBy("block")
    firsts = rows.groupBy("block").agg(F.max("place").alias("first_place")).select(
        "first_place", F.coalesce(F.lead("block").over(by_block), F.first("block").over(by_block)).alias("visits"))
    both = F.filter(F.array(F.struct(F.col("block").alias("at"), F.lit(False).alias("visitor")),
                            F.struct(F.col("visits").alias("at"), F.lit(True).alias("visitor"))), lambda x: x["at"].isNotNull())
    return (rows.join(F.broadcast(firsts), rows["place"] == firsts["first_place"], "left")
            .select("doc_id", "text", "place", F.inline(both))
            .withColumn("next_text", F.lead("text").over(in_order())))


def in_order() -> Window:
    """Descending ids within a block; visitors come last."""
    return Window.partitionBy("at").orderBy("visitor", F.desc("place"), F.xxhash64("text"))


def compare_edited(docs: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprints of each text and of its edited form, whose second half is the next document's beginning."""
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    rows = (with_next_document(docs).withColumn("edited", edited)
            .withColumn("sketch", fingerprint(F.col("text"), size))
            .withColumn("next_sketch", F.lead("sketch").over(in_order()))
            .where("NOT visitor")
            .select("doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    "sketch", "next_sketch", fingerprint(F.col("edited"), size).alias("edited_sketch")))
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("sketch")).alias("fingerprint"),
                       as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                       resemblance(F.col("sketch"), F.col("edited_sketch"), size).alias("near_edited"),
                       resemblance(F.col("sketch"), F.col("next_sketch"), size).alias("near_next"),
                       distinct_shingles(F.col("sketch"), size).alias("distinct_shingles"))
