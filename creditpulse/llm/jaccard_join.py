"""Link documents whose sets of word shingles are alike, without losing a link.

Equal sets are one node.  Of each set only the rarest shingles are indexed:
two sets that are alike enough must share one of them.  Sets that meet in the
index are put into small blocks of similar size, and index lists skip every
pair of blocks whose positions in the lists leave too few shingles for a link.
Inside a pair of blocks, parity bitmaps rule out most sets, and the overlaps of
the others are computed incrementally: those of the next set follow from those
of the set before by the shingles in which the two differ.  A group of
thousands of near copies is thereby spread over many small tasks and never
listed pair by pair; each pair of blocks returns only links that join something.

Defined results: words are separated by white space and compared in lower case
(ASCII).  A text with fewer words than a shingle is one shingle; a NULL, empty
or blank text has none and is linked to nothing.  A row without doc_id is left
out.  Rows that repeat a doc_id are one document if their texts are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.llm import text_arrays as ta
from creditpulse.llm.components import connected_components
from creditpulse.llm.repeats import by_document, identified_texts, list_column
from creditpulse.llm.selection import likely_rows, select_ids
from creditpulse.operators.common import reusable

SET_SCHEMA = "doc_id long, n_shingles long, set_key long, parity binary, indexed array<long>"
CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class JoinSpec:
    """Shingle length, the least similarity in percent, and the sizes of the bounded helpers."""

    words: int = 5
    percent: int = 80
    block_sets: int = 256
    common_cells: int = 1 << 23
    common_kept: int = 1 << 20


def _shingles(spec: JoinSpec, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every shingle of a block, repeats included."""
    low = ta.LOWER[data]
    starts, ends, bounds = ta.words(low, offsets)
    sums = ta.prefix_sums(ta.word_hashes(low, starts, ends))
    place, doc = ta.places(bounds, spec.words)
    size = np.diff(bounds)
    short = np.flatnonzero((size > 0) & (size < spec.words))
    first = np.concatenate((place, bounds[short]))
    last = np.concatenate((place + spec.words, bounds[short + 1]))
    return ta.mix(ta.stretch(sums, first, last)), np.concatenate((doc, short))


def _common(batches: Iterator[pa.RecordBatch], spec: JoinSpec) -> Iterator[pa.RecordBatch]:
    """Cells of the hash space that hold far more shingles of this partition than others."""
    seen = np.zeros(spec.common_cells, dtype=np.int32)
    for batch in batches:
        for _, _, data, offsets in ta.text_blocks(batch.column(1)):
            h, _ = _shingles(spec, data, offsets)
            np.add.at(seen, (h % np.uint64(spec.common_cells)).astype(np.int64), 1)
    cell = np.flatnonzero(seen >= 3 + 4 * seen.mean())
    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(seen[cell].astype(np.int64))], names=["cell", "n"])


def common_shingles(texts: DataFrame, spec: JoinSpec) -> np.ndarray:
    """A level per hash cell: 0 for rare shingles, more for more frequent ones.  Any levels keep the join exact."""
    rows = texts.mapInArrow(partial(_common, spec=spec), "cell long, n long") \
        .groupBy("cell").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "cell").limit(spec.common_kept).toArrow()
    level = np.zeros(spec.common_cells, dtype=np.uint8)
    level[rows["cell"].to_numpy()] = 1 + np.log2(rows["n"].to_numpy().astype(float)).astype(np.uint8)
    return level


def _distinct(h: np.ndarray, doc: np.ndarray, order_by: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles in the given order, and where each document's begin."""
    order = np.argsort(order_by)
    order = order[np.argsort(doc[order].astype(np.uint16 if docs < 1 << 16 else np.uint32), kind="stable")]
    h, doc = h[order], doc[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    return h[new], np.searchsorted(doc[new], np.arange(docs + 1))


def _parity(h: np.ndarray) -> bytes:
    """Bit i: whether an odd number of hashes fall on it.  At least as many bits as hashes, a power of two."""
    bits = max(64, 1 << int(len(h) - 1).bit_length())
    return np.packbits(np.bincount((h % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def _sets(batches: Iterator[pa.RecordBatch], spec: JoinSpec, level: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, parity, indexed, seen = [], [], [], [], set()
        for lo, hi, data, offsets in ta.text_blocks(batch.column(1)):
            h, doc = _shingles(spec, data, offsets)
            common = level.value[(h % np.uint64(spec.common_cells)).astype(np.int64)].astype(np.uint64)
            h, bounds = _distinct(h, doc, (common << np.uint64(56)) | (h >> np.uint64(8)), hi - lo)
            sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(ta.mix(h))))[bounds]
            key = ta.mix(np.diff(sums) + np.diff(bounds).astype(np.uint64)).view(np.int64)
            for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                # An equal set of the same batch is indexed once.
                again = b == a or int(key[k]) in seen
                seen.add(int(key[k]))
                least = -(-(b - a) * spec.percent // 100)
                sizes.append(b - a)
                keys.append(int(key[k]) if b > a else None)
                parity.append(None if again else _parity(h[a:b]))
                indexed.append(None if again else h[a:b - least + 1].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(parity, pa.binary()),
             pa.array(indexed, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "parity", "indexed"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Chunks of rows sorted by ``cell``, none cut in two, with where each cell begins."""
    held, size = [], 0

    def bounds(table: pa.Table) -> np.ndarray:
        cell = table["cell"].to_numpy()
        return np.concatenate((np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))), [len(cell)]))

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size >= CHUNK_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            at = bounds(table)
            if len(at) > 2:
                yield at[:-1], table.slice(0, at[-2])
                held = table.slice(at[-2]).to_batches()
            size = 0
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield bounds(table), table


def _folded(parity: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of equal length; folding keeps parity."""
    least = min(map(len, parity))
    out = np.empty((len(parity), least), dtype=np.uint8)
    for k, x in enumerate(parity):
        out[k] = np.bitwise_xor.reduce(np.frombuffer(x, dtype=np.uint8).reshape(-1, least), axis=0)
    return out.view(np.uint64)


def _may_link(batches: Iterator[pa.RecordBatch], spec: JoinSpec) -> Iterator[pa.RecordBatch]:
    """The sets of each cell that have a partner there as far as size and bitmap tell."""
    for at, table in _cells(batches):
        size, side = table["n_shingles"].to_numpy(), table["side"].to_numpy()
        parity, keep = table["parity"].to_pylist(), np.zeros(table.num_rows, dtype=bool)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a < 2:
                continue
            bits, n, s = _folded(parity[a:b]), size[a:b], side[a:b]
            for k in range(b - a - 1):
                differ = np.bitwise_count(bits[k] ^ bits[k + 1:]).sum(axis=1, dtype=np.int64)
                # Alike sets differ in at most (100 - p) / (100 + p) of their summed sizes.
                near = ((100 + spec.percent) * differ <= (100 - spec.percent) * (n[k] + n[k + 1:])) & \
                       ((s[k] != s[k + 1:]) | (s[k] == 2))
                if near.any():
                    keep[a + k] = True
                    keep[a + k + 1:b] |= near
        yield pa.RecordBatch.from_arrays([table["cell"].combine_chunks(), table["node"].combine_chunks()],
                                         names=["cell", "doc_id"]).filter(pa.array(keep))


def _full_sets(batches: Iterator[pa.RecordBatch], spec: JoinSpec) -> Iterator[pa.RecordBatch]:
    """The whole set of each document, once for each cell it is in."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        row, (cell,) = list_column(batch.column(2))
        sets = []
        for lo, hi, data, offsets in ta.text_blocks(batch.column(1)):
            h, doc = _shingles(spec, data, offsets)
            h, bounds = _distinct(h, doc, h, hi - lo)
            sets += [h[bounds[k - lo]:bounds[k - lo + 1]].tobytes() for k in row[slice(*np.searchsorted(row, [lo, hi]))]]
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(ids[row]), pa.array(sets, pa.binary())],
                                         names=["cell", "doc_id", "shingles"])


def alike_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that are alike and not yet joined by earlier ones; each set is sorted and distinct."""
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    token, number = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(number, kind="stable")]
    begin = np.concatenate(([0], np.cumsum(np.bincount(number, minlength=len(token)))))
    tokens = np.split(number, np.cumsum(size)[:-1])

    def counts(of: np.ndarray) -> np.ndarray:
        """How many of these shingles each set has."""
        length = begin[of + 1] - begin[of]
        at = np.arange(length.sum()) + np.repeat(begin[of] - np.cumsum(length) + length, length)
        return np.bincount(holders[at], minlength=len(sets))

    joined = np.arange(len(sets))
    common, before = np.zeros(len(sets), dtype=np.int64), np.zeros(0, dtype=np.int64)
    for k, own in enumerate(tokens):
        gone, come = np.setdiff1d(before, own, assume_unique=True), np.setdiff1d(own, before, assume_unique=True)
        if len(gone) < len(own):
            common = common - counts(gone) + counts(come)
        else:
            common = counts(own)
        before = own
        for other in np.flatnonzero(100 * common >= percent * (size[k] + size - common)):
            if joined[other] != joined[k]:
                joined[joined == joined[other]] = joined[k]
                yield k, int(other)


def _links(batches: Iterator[pa.RecordBatch], spec: JoinSpec) -> Iterator[pa.RecordBatch]:
    for at, table in _cells(batches):
        ids, sets = table["doc_id"].to_numpy(), [np.frombuffer(x, dtype=np.uint64) for x in table["shingles"].to_pylist()]
        found = [(ids[a + i], ids[a + j]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())
                 for i, j in alike_pairs(sets[a:b], spec.percent)]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _block_pairs(index: DataFrame, blocks: DataFrame, spec: JoinSpec) -> DataFrame:
    """Pairs of blocks that share an indexed shingle with enough of both sets behind it."""
    rest = F.col("n_shingles") - F.col("place")
    lists = index.join(blocks.select("node", "block"), "node").groupBy("shingle", "block").agg(
        F.max(rest).alias("rest"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"),
        F.count("*").alias("sets"))
    a, b = lists.alias("a"), lists.alias("b")
    reach = (100 + spec.percent) * F.least("a.rest", "b.rest") >= spec.percent * (F.col("a.least") + F.col("b.least"))
    sizes = (100 * F.col("a.most") >= spec.percent * F.col("b.least")) & (100 * F.col("b.most") >= spec.percent * F.col("a.least"))
    inside = (F.col("a.block") < F.col("b.block")) | ((F.col("a.block") == F.col("b.block")) & (F.col("a.sets") > 1))
    return a.join(b, F.col("a.shingle") == F.col("b.shingle")).where(inside & reach & sizes) \
        .select(F.col("a.block").alias("one"), F.col("b.block").alias("two")).distinct()


def similar_documents(docs: DataFrame, spec: JoinSpec = JoinSpec()) -> DataFrame:
    """doc_id, n_shingles and component_id: the least doc_id reachable over links."""
    spark, texts = docs.sparkSession, identified_texts(docs)
    level = spark.sparkContext.broadcast(common_shingles(texts, spec))
    sets = reusable(texts.mapInArrow(partial(_sets, spec=spec, level=level), SET_SCHEMA))
    firsts = sets.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    nodes = reusable(sets.select("doc_id", "n_shingles", "set_key").join(firsts, "set_key", "left")
                     .select("doc_id", "n_shingles", "set_key", F.coalesce("first_id", "doc_id").alias("node")))

    # Index lists of two different sets or more.
    by_shingle = Window.partitionBy("shingle")
    index = sets.where("indexed IS NOT NULL").select("set_key", "n_shingles", F.posexplode("indexed").alias("place", "shingle")) \
        .withColumn("leader", F.min("set_key").over(by_shingle)).withColumn("last", F.max("set_key").over(by_shingle)) \
        .where("leader <> last").drop("last")
    index = reusable(index.withColumnRenamed("set_key", "node"))

    # Blocks: sets that met the same leader and have about the same size.
    step = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / spec.percent)))
    met = index.groupBy("node").agg(F.min("leader").alias("leader"), F.first("n_shingles").alias("n_shingles")) \
        .withColumn("step", step)
    parts = met.groupBy("leader", "step").agg(F.ceil(F.count("*") / spec.block_sets).alias("parts"))
    blocks = reusable(met.join(parts, ["leader", "step"]).select(
        "node", F.xxhash64("leader", "step", F.expr("pmod(xxhash64(node), parts)")).alias("block")))

    pairs = _block_pairs(index, blocks, spec).withColumn("cell", F.xxhash64("one", "two"))
    sides = pairs.select("cell", F.explode(F.when(F.col("one") == F.col("two"), F.array(F.struct(F.col("one").alias("block"), F.lit(2).alias("side"))))
                                           .otherwise(F.array(F.struct(F.col("one").alias("block"), F.lit(0).alias("side")),
                                                              F.struct(F.col("two").alias("block"), F.lit(1).alias("side"))))).alias("x")) \
        .select("cell", "x.block", "x.side")
    bitmaps = sets.where("parity IS NOT NULL").groupBy("set_key").agg(
        F.first("parity").alias("parity"), F.first("n_shingles").alias("n_shingles"))
    first_doc = nodes.where("set_key IS NOT NULL AND node = doc_id").select("set_key", "node").distinct()
    described = blocks.withColumnRenamed("node", "set_key").join(bitmaps, "set_key").join(first_doc, "set_key")
    near = (sides.join(described, "block").select("cell", "side", "node", "n_shingles", "parity")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(partial(_may_link, spec=spec), "cell long, doc_id long"))
    near = reusable(near)
    links = (by_document(likely_rows(texts, near.select("doc_id")), near, "cell").where("items IS NOT NULL")
             .mapInArrow(partial(_full_sets, spec=spec), "cell long, doc_id long, shingles binary")
             .repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(partial(_links, spec=spec), "a long, b long"))
    groups = connected_components(links)
    return nodes.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def one_per_group(docs: DataFrame, spec: JoinSpec = JoinSpec()) -> DataFrame:
    """The documents, with all their columns, that are the first of their group."""
    later = similar_documents(docs, spec).where("component_id <> doc_id").select("doc_id")
    return select_ids(docs, later, keep=False)
