"""Remove long byte strings that already occur earlier in the corpus, keeping the first copy.

Runs of text whose repeats are certain are settled by ``repeats``.  The runs
that may repeat in part are gathered by anchor, and a suffix order of their
text, with the previous and the next smaller position in that order, tells
which places have an earlier match of the full length (a longest previous
factor of at least ``length`` bytes).  An anchor whose runs have more text than
``GROUP_BYTES`` might not fit a task: their windows travel one by one, keyed by
their hash, without text.  Copies inside a block of texts are settled on the
spot, so a window that all documents share sends one row per block to its hash.

Defined results: texts are their UTF-8 bytes, matches never cross documents,
and a NULL text is empty.  A row without doc_id keeps everything and removes
nothing elsewhere.  Rows that repeat a doc_id with the same text stand at the
same place, so neither removes the other.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.llm import text_arrays as ta
from creditpulse.llm.repeats import (WindowSpec, by_document, covered, list_column, repeats_within, settle_runs,
                                     window_runs)
from creditpulse.operators.common import reusable

ANCHOR_BYTES = 24
CHUNK_BYTES = 4 << 20
GROUP_BYTES = 1 << 20
PIECE_SCHEMA = "anchor long, doc_id long, start long, piece binary, repeats boolean"
SPAN_SCHEMA = "doc_id long, start long, n_windows int"
CUT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<first:long,last:long>>, kept binary"


def _ranked(values: np.ndarray) -> np.ndarray:
    """Dense rank of each value."""
    order = np.argsort(values)
    ordered = values[order]
    rank = np.empty(len(values), dtype=np.uint64)
    rank[order] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])))
    return rank


def prefix_ranks(data: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the ``depth`` bytes that begin at each place, by doubling the compared length."""
    width, halves = min(8, depth), []
    while width < depth:
        step = min(width, depth - width)
        halves.append(step)
        width += step
    needed = np.zeros(len(data) + 8, dtype=bool)
    needed[places] = True
    stages = [np.flatnonzero(needed)]
    for step in reversed(halves):
        needed[step:] |= needed[:-step].copy()
        stages.append(np.flatnonzero(needed))
    at = stages.pop()
    padded = np.concatenate((data, np.zeros(16, dtype=np.uint8)))
    first = np.ndarray((len(data) + 8,), dtype=">u8", buffer=padded, strides=(1,))[at].astype(np.uint64)
    rank = np.zeros(len(data) + 8, dtype=np.uint64)
    rank[at] = _ranked(first >> np.uint64(8 * (8 - min(8, depth))))
    for step in halves:
        at = stages.pop()
        rank[at] = _ranked((rank[at] << np.uint64(32)) | rank[at + step])
    return rank[places]


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each, or -1.

    All links start at the neighbour and jump over larger values together, so
    the number of passes stays near the logarithm of the length.
    """
    link = np.arange(len(values)) - 1
    open_ = np.arange(len(values))
    while len(open_):
        open_ = open_[link[open_] >= 0]
        open_ = open_[values[link[open_]] >= values[open_]]
        link[open_] = link[link[open_]]
    return link


def matches_earlier(data: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Whether the ``depth`` bytes at each place (ascending) also begin at an earlier place of the list."""
    if not len(places):
        return np.zeros(0, dtype=bool)
    rank = prefix_ranks(data, places, depth)
    order = np.argsort(rank)
    ordered = rank[order]
    before = previous_smaller(order)
    after = len(order) - 1 - previous_smaller(order[::-1])[::-1]
    found = (before >= 0) & (ordered[before] == ordered)
    inside = after < len(order)
    found[inside] |= ordered[after[inside]] == ordered[inside]
    out = np.empty(len(places), dtype=bool)
    out[order] = found
    return out


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each document's listed runs; of crowded anchors' runs, the single windows by hash."""
    names = ["anchor", "doc_id", "start", "piece", "repeats"]
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        row, (anchor, start, count, crowded) = list_column(batch.column(2))
        crowded = crowded.astype(bool)
        pieces = []
        for lo, hi, data, offsets in ta.text_blocks(batch.column(1)):
            text = data.tobytes()
            own = np.arange(*np.searchsorted(row, [lo, hi]))
            for k in own[~crowded[own]]:
                begin = offsets[row[k] - lo] + start[k]
                pieces.append(text[begin:begin + count[k] + length - 1])
            own = own[crowded[own]]
            if len(own):
                run = np.repeat(own, count[own])
                place = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
                at = offsets[row[run] - lo] + place
                key = ta.mix(ta.stretch(ta.prefix_sums(ta.byte_values(data)), at, at + length)).view(np.int64)
                doc_id = ids[row[run]]
                repeats = repeats_within(key, doc_id, place)
                # Settled windows need no company: send them anywhere but to their hash.
                key = np.where(repeats, key ^ (doc_id * 0x9E3779B1 + place), key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(doc_id), pa.array(place), pa.nulls(len(key), pa.binary()), pa.array(repeats)],
                    names=names)
        rest = ~crowded
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[rest]), pa.array(ids[row[rest]]), pa.array(start[rest]), pa.array(pieces, pa.binary()),
             pa.nulls(len(pieces), pa.bool_())], names=names)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by anchor so that no anchor is cut in two."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            size = sum(x.nbytes for x in held) if cut else 0
    if held:
        yield pa.Table.from_batches(held)


def _match_windows(table: pa.Table) -> pa.RecordBatch:
    """The single windows that are settled, or whose hash has an earlier place in the table."""
    key, doc_id, start, repeats = (table[c].to_numpy() for c in ("anchor", "doc_id", "start", "repeats"))
    found = repeats.astype(bool) | repeats_within(key, doc_id, start)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id[found]), pa.array(start[found]), pa.array(np.ones(found.sum(), dtype=np.int32))],
        names=["doc_id", "start", "n_windows"])


def _match_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of places with an earlier match of the full length."""
    for table in _whole_groups(batches):
        single = pc.is_null(table["piece"])
        yield _match_windows(table.filter(single))
        table = table.filter(pc.invert(single))
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_id, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
        again = (doc_id[1:] == doc_id[:-1]) & (start[1:] == start[:-1])
        if again.any():
            keep = np.concatenate(([True], ~again))
            table, doc_id, start = table.filter(pa.array(keep)), doc_id[keep], start[keep]
        sizes = pc.binary_length(table["piece"]).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(table["piece"].to_pylist()), dtype=np.uint8)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        place, piece = ta.places(bounds, length)
        found = matches_earlier(data, place, length)
        place, piece = place[found], piece[found]
        head = np.flatnonzero(np.concatenate(([True], np.diff(place) != 1))[:len(place)])
        count = np.diff(np.append(head, len(place)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_id[piece[head]]), pa.array(start[piece[head]] + place[head] - bounds[piece[head]]),
             pa.array(count.astype(np.int32))], names=["doc_id", "start", "n_windows"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered bytes of each document."""
    for batch in batches:
        row, (first, last) = list_column(batch.column(2))
        n_bytes, n_removed, spans, kept = [], [], [], []
        for lo, hi, data, offsets in ta.text_blocks(batch.column(1)):
            own = slice(*np.searchsorted(row, [lo, hi]))
            shift = offsets[row[own] - lo]
            gone = covered(len(data), first[own] + shift, last[own] + shift)
            for a, b in zip(offsets[:-1], offsets[1:]):
                out = gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], out.view(np.int8), [0]))))
                n_bytes.append(b - a)
                n_removed.append(int(out.sum()))
                spans.append([{"first": int(x), "last": int(y)} for x, y in edges.reshape(-1, 2)])
                kept.append(data[a:b][~out].tobytes() if len(edges) else data[a:b].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
             pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, length: int = 100, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Each document without the bytes covered by a string of ``length`` bytes that also starts earlier.

    Returns doc_id, n_bytes, n_removed, spans (maximal removed runs of byte
    positions, end exclusive) and kept (the other bytes, which may end inside
    a character).  Anchors with more than ``group_bytes`` of text to compare are
    split by window; the result is the same.
    """
    spec = WindowSpec("byte", length, min(ANCHOR_BYTES, length))
    settled = reusable(settle_runs(window_runs(docs, spec)))
    # All windows of a run hold its anchor, so a run has less text than two windows.
    runs = settled.where("NOT repeats").withColumn("crowded", F.col("anchor_runs") * (2 * length) > group_bytes)
    partial_runs = by_document(docs, runs, "anchor", "start", "n_windows", "crowded").where("items IS NOT NULL")
    matched = (partial_runs.mapInArrow(partial(_pieces, length=length), PIECE_SCHEMA)
               .repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(partial(_match_pieces, length=length), SPAN_SCHEMA))
    spans = settled.where("repeats").select("doc_id", "start", "n_windows").unionByName(matched) \
        .withColumn("last", F.col("start") + F.col("n_windows") + (length - 1))
    return by_document(docs, spans, "start", "last").mapInArrow(_cut, CUT_SCHEMA)


def kept_digest(cut: DataFrame) -> DataFrame:
    """The counts of each document with a digest of what it keeps."""
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
