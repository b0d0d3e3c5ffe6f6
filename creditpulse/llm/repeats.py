"""Find fixed-length windows of text that also start earlier in the corpus.

One row per window would shuffle many times the input.  Instead, neighbouring
windows whose least k-gram hash is the same k-gram (the anchor) travel as one
run: equal windows have equal anchors, so every repeat meets under its anchor.

1. ``window_runs``: one row per run, keyed by anchor, with a hash of the run's
   whole content.  Copies inside one Arrow batch are settled on the spot, so a
   passage that a third of all documents share sends one row per batch.
2. ``settle_runs``: a run whose content occurs earlier repeats as a whole.  A
   run that shares its anchor with other contents may repeat in part.
3. The caller looks at the windows of those few partial runs one by one.

"Earlier" means a smaller doc_id, or the same document and an earlier start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.llm import text_arrays as ta

_PLACE_BITS = np.uint64(2**31 - 1)  # a text has fewer bytes than this
RUN_SCHEMA = "anchor long, content long, doc_id long, start long, n_windows int, repeats boolean"


@dataclass(frozen=True)
class WindowSpec:
    """Windows of ``length`` words or bytes, anchored by k-grams of ``anchor`` units."""

    unit: str
    length: int
    anchor: int

    def __post_init__(self) -> None:
        if self.unit not in ("word", "byte") or not 1 <= self.anchor <= self.length:
            raise ValueError(f"not a window: {self}")

    def sums(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums over the block's units, and where each document's units begin."""
        if self.unit == "byte":
            return ta.prefix_sums(ta.byte_values(data)), offsets
        starts, ends, bounds = ta.words(data, offsets)
        return ta.prefix_sums(ta.word_hashes(data, starts, ends)), bounds


def _runs(spec: WindowSpec, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, document row, start and window count of each run of a block."""
    sums, bounds = spec.sums(data, offsets)
    place, doc = ta.places(bounds, spec.length)
    if not len(place):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    grams = ta.every_stretch(sums, spec.anchor)
    # Order by the hash's high bits, then leftmost: the choice depends on the window's content alone.
    ranked = (grams & ~_PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    least = ta.sliding_min(ranked, spec.length - spec.anchor + 1)[place] & _PLACE_BITS
    first = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]))))
    anchor = grams[least[first]]
    count = np.diff(np.append(first, len(place)))
    begin = place[first]
    content = ta.mix(ta.stretch(sums, begin, begin + count + spec.length - 1))
    return anchor.view(np.int64), content.view(np.int64), doc[first], begin - bounds[doc[first]], count


def repeats_within(key: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether an equal key stands at an earlier place among these rows."""
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    shared = order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(key) else order
    shared = shared[np.lexsort((start[shared], doc_id[shared], key[shared]))]
    k, d, s = key[shared], doc_id[shared], start[shared]
    head = np.concatenate(([True], k[1:] != k[:-1]))[:len(k)]
    first = np.flatnonzero(head)[np.cumsum(head) - 1] if len(k) else head
    out = np.zeros(len(key), dtype=bool)
    out[shared] = (d != d[first]) | (s != s[first]) if len(k) else False
    return out


def _run_batches(batches: Iterator[pa.RecordBatch], spec: WindowSpec) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        parts = []
        for lo, hi, data, offsets in ta.text_blocks(batch.column(1)):
            anchor, content, row, start, count = _runs(spec, data, offsets)
            parts.append((anchor, content, ids[lo:hi][row], start, count))
        if not parts:
            continue
        anchor, content, doc_id, start, count = (np.concatenate(x) for x in zip(*parts))
        repeats = repeats_within(anchor ^ (content << 1), doc_id, start)
        # Settled rows need no company: send them anywhere but to their anchor.
        anchor = np.where(repeats, content ^ (doc_id * 0x9E3779B1 + start), anchor)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(content), pa.array(doc_id), pa.array(start),
             pa.array(count.astype(np.int32)), pa.array(repeats)],
            names=["anchor", "content", "doc_id", "start", "n_windows", "repeats"])


def identified_texts(docs: DataFrame) -> DataFrame:
    """doc_id and text of the rows that have a doc_id."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where("doc_id IS NOT NULL")


def window_runs(docs: DataFrame, spec: WindowSpec) -> DataFrame:
    """One row per run of windows that share an anchor."""
    return identified_texts(docs).mapInArrow(partial(_run_batches, spec=spec), RUN_SCHEMA)


def elsewhere_earlier(*key: str) -> Column:
    """Whether the first place with this key is another than the row's own."""
    place = F.struct("doc_id", "start")
    return F.first(place).over(Window.partitionBy(*key).orderBy("doc_id", "start")) != place


def settle_runs(runs: DataFrame) -> DataFrame:
    """Runs that repeat as a whole (``repeats``), and those that may repeat in part (not ``repeats``).

    ``anchor_runs`` counts the runs under the anchor that may repeat in part.
    """
    by_anchor = Window.partitionBy("anchor")
    return (runs.repartition("anchor")
            .withColumn("repeats", F.col("repeats") | elsewhere_earlier("anchor", "content"))
            .withColumn("shared", F.min("content").over(by_anchor) != F.max("content").over(by_anchor))
            .withColumn("anchor_runs", F.count_if(~F.col("repeats")).over(by_anchor))
            .where("repeats OR shared")
            .select("anchor", "doc_id", "start", "n_windows", "repeats", "anchor_runs"))


def by_document(docs: DataFrame, rows: DataFrame, *fields: str) -> DataFrame:
    """Every document with the list ``items`` of its rows' fields (NULL where it has none)."""
    items = rows.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("items"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(items, "doc_id", "left")


def list_column(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row of each item of a list-of-structs column, and the items' fields."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), [x.to_numpy(zero_copy_only=False) for x in flat.flatten()]


def covered(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one stretch first..last (end exclusive)."""
    depth = np.zeros(size + 1, dtype=np.int32)
    np.add.at(depth, np.minimum(first, size), 1)
    np.add.at(depth, np.minimum(last, size), -1)
    return np.cumsum(depth[:-1]) > 0
