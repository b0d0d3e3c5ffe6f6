"""Build the trie of conversations that begin alike, to see what a cache of shared openings would save.

A node is a distinct sequence of first turns, known by a digest of them.
Conversations are cut into blocks of a fixed number of turns and grouped by the
digests at the blocks' ends first.  Where one block alone follows another, its
turns have the same members and are taken over as they are; only where siblings
diverge are the turns inside their blocks grouped one by one.

Sums over subtrees need no walk down the trie.  Every node belongs to its
smallest conversation, so each conversation has an unbroken lower end of its own
path; it adds that end up once and reports the total to the nodes above.

Defined results: turns are ordered by ``turn``, NULL first, ties by role and
text digests; a NULL role or text is empty; repeated rows are turns of their own;
rows without conv_id are left out.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.operators.common import reusable

BLOCK_TURNS = 4
IDS_IN_CHUNK = 4096
WORD = r"[^\x20\x09-\x0D]+"
ROOT = "named_struct('a', 0L, 'b', 0L)"
ENDS_SCHEMA = "node struct<a:long,b:long>, ends_sha256 string"


def _placed_turns(turns: DataFrame) -> DataFrame:
    """conv_id, depth, the digests of the sequence up to the turn (``node``) and before it (``up``), words, is_last."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"depth": F.row_number().over(order).cast("long"), "is_last": F.lead("x").over(order).isNull()})
    # A sequence is the set of its (place, turn) pairs, so their hashes may be combined in any order.
    rows = rows.withColumns({"x": F.xxhash64("depth", "x"), "y": F.xxhash64("depth", "y")})
    rows = rows.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
    return rows.select("conv_id", "depth", F.struct("a", "b").alias("node"), "words", "is_last", F.struct(
        F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b")).alias("up"))


def _nodes(placed: DataFrame, block_turns: int) -> DataFrame:
    """node, up, depth, words, conv_id (the smallest member), n_convs and n_ends of every node below the root."""
    turn = F.struct("depth", "node", "up", "words")
    blocks = placed.groupBy("conv_id", F.expr(f"(depth - 1) div {block_turns}").alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("path"), F.max("is_last").alias("is_last"))
    blocks = blocks.select("conv_id", "is_last", "path", F.col("path")[0]["up"].alias("start"), F.element_at("path", -1)["node"].alias("end"))
    groups = reusable(blocks.groupBy("start", "end").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("is_last").alias("n_ends"),
        F.first("path").alias("path")))
    siblings = groups.groupBy("start").agg(F.count("*").alias("n_siblings"))
    turns = groups.join(siblings, "start").select(
        "conv_id", "n_convs", "n_siblings", F.explode("path").alias("t"),
        F.when(F.col("t.node") == F.col("end"), F.col("n_ends")).otherwise(0).alias("n_ends")) \
        .select("t.*", "conv_id", "n_convs", "n_ends", "n_siblings")
    alone = turns.where("n_siblings = 1").drop("n_siblings")
    refined = turns.where("n_siblings > 1").groupBy("node", "up", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"))
    return alone.unionByName(refined)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the chunks of each node, which follow one another in order, without holding them together."""
    node, digest = None, None
    for batch in batches:
        done = []
        for now, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if now == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = now, hashlib.sha256()
            digest.update(ids.encode())
        yield _ends_batch(done)
    if digest:
        yield _ends_batch([(node, digest.hexdigest())])


def _ends_batch(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    node = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], node), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def _ends(last_nodes: DataFrame) -> DataFrame:
    """Per node, the hash of the comma-joined ids of the conversations that end there."""
    chunks = last_nodes.groupBy("node", F.floor(F.col("conv_id") / IDS_IN_CHUNK).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInArrow(_hash_ends, ENDS_SCHEMA)


def _zero_if_missing(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without any.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list the
    conv_ids, those without turns included.  Columns: conv_id (the smallest
    member), depth, parent_conv_id, n_convs (members), n_children, n_leaves
    (childless nodes of the subtree), saved_tokens (words of the subtree that
    more than one member has, counted for all but one) and ends_sha256 (hash of
    the ids of the members that end there).
    """
    placed = reusable(_placed_turns(turns))
    ids = placed.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")).distinct()
    empty = ids.join(placed.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0") \
        .join(F.broadcast(empty.agg(F.count("*").alias("n_ends")))) \
        .withColumns({"node": F.expr(ROOT), "up": F.lit(None).cast("struct<a:long,b:long>"), "depth": F.lit(0).cast("long"), "words": F.lit(0).cast("long")})

    # The lower end of each conversation's path that is its own, added up from the last turn.
    path = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    whole = Window.partitionBy("conv_id")
    nodes = reusable(_nodes(placed, block_turns).unionByName(root).withColumns({
        "saved": F.sum((F.col("n_convs") - 1) * F.col("words")).over(path),
        "top": F.min("depth").over(whole), "bottom": F.max("depth").over(whole),
        "leaf": F.first(F.col("n_convs") == F.col("n_ends")).over(path).cast("long")}))

    tops = nodes.where("depth = top AND depth > 0").select("conv_id", "top", "saved", "leaf")
    above = placed.select("conv_id", "depth", "node").unionByName(
        tops.select("conv_id", F.lit(0).cast("long").alias("depth"), F.expr(ROOT).alias("node")))
    reported = above.join(tops, "conv_id").where("depth < top").groupBy("node").agg(
        F.sum("saved").alias("saved_below"), F.sum("leaf").alias("leaves_below"),
        F.count_if(F.col("depth") == F.col("top") - 1).alias("children_below"))

    owners = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    own_parent = nodes.where("depth > top OR depth = 0").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    joined = own_parent.unionByName(nodes.where("depth = top AND depth > 0").join(owners, "up"))

    ends = _ends(placed.where("is_last").select("node", "conv_id").union(empty.select(F.expr(ROOT), "conv_id")))
    return joined.join(reported, "node", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        (_zero_if_missing("children_below") + (F.col("depth") < F.col("bottom")).cast("long")).alias("n_children"),
        (_zero_if_missing("leaves_below") + F.col("leaf")).alias("n_leaves"),
        (_zero_if_missing("saved_below") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
