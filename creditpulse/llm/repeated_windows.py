"""Remove passages of words that already stand earlier in the corpus.

Rabin-Karp hashes name every window of ``length`` consecutive words; Spark
finds the windows that start earlier elsewhere; overlapping windows merge into
maximal removal intervals.

Defined results: a NULL, empty or blank text has no words.  A document shorter
than a window keeps all words.  A row without doc_id keeps all words and
removes none elsewhere.  Rows that repeat a doc_id with the same text stand at
the same place, so neither removes the other.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.llm import text_arrays as ta
from creditpulse.llm.repeats import (WindowSpec, by_document, covered, elsewhere_earlier, list_column,
                                     repeats_within, settle_runs, window_runs)
from creditpulse.operators.common import reusable

ANCHOR_WORDS = 5
WINDOW_SCHEMA = "hash long, doc_id long, start long, repeats boolean"
CUT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<first:long,last:long>>, kept string"


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The single windows of each document's listed runs."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        row, (start, count) = list_column(batch.column(2))
        found = [(np.zeros(0, dtype=np.int64),) * 3]
        for lo, hi, data, offsets in ta.text_blocks(batch.column(1)):
            own = slice(*np.searchsorted(row, [lo, hi]))
            begin, end, bounds = ta.words(data, offsets)
            sums = ta.prefix_sums(ta.word_hashes(data, begin, end))
            run = np.repeat(np.arange(own.start, own.stop), count[own])
            step = np.arange(len(run)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
            place = start[run] + step
            at = bounds[row[run] - lo] + place
            found.append((ta.mix(ta.stretch(sums, at, at + length)).view(np.int64), ids[row[run]], place))
        key, doc_id, place = (np.concatenate(x) for x in zip(*found))
        repeats = repeats_within(key, doc_id, place)
        key = np.where(repeats, key ^ (doc_id * 0x9E3779B1 + place), key)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc_id), pa.array(place), pa.array(repeats)],
                                         names=["hash", "doc_id", "start", "repeats"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered words of each document."""
    for batch in batches:
        row, (first, last) = list_column(batch.column(2))
        n_words, n_removed, spans, kept = [], [], [], []
        for lo, hi, data, offsets in ta.text_blocks(batch.column(1)):
            own = slice(*np.searchsorted(row, [lo, hi]))
            begin, end, bounds = ta.words(data, offsets)
            shift = bounds[row[own] - lo]
            gone = covered(len(begin), first[own] + shift, last[own] + shift)
            for i in range(hi - lo):
                a, b = bounds[i], bounds[i + 1]
                out = gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], out.view(np.int8), [0]))))
                n_words.append(b - a)
                n_removed.append(int(out.sum()))
                spans.append([{"first": int(x), "last": int(y)} for x, y in edges.reshape(-1, 2)])
                tokens = data[offsets[i]:offsets[i + 1]].tobytes().split() if b > a else []
                if len(edges):
                    tokens = [tokens[k] for k in np.flatnonzero(~out)]
                kept.append(b" ".join(tokens).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
             pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "spans", "kept"])


def remove_repeated_windows(docs: DataFrame, length: int = 20) -> DataFrame:
    """Each document without the words covered by a window of ``length`` words that also starts earlier.

    Returns doc_id, n_words, n_removed, spans (maximal removed runs of word
    positions, end exclusive) and kept (the other words, joined by one space).
    """
    spec = WindowSpec("word", length, min(ANCHOR_WORDS, length))
    settled = reusable(settle_runs(window_runs(docs, spec)))
    partial_runs = by_document(docs, settled.where("NOT repeats"), "start", "n_windows").where("items IS NOT NULL")
    windows = (partial_runs.mapInArrow(partial(_windows, length=length), WINDOW_SCHEMA)
               .withColumn("repeats", F.col("repeats") | elsewhere_earlier("hash"))
               .where("repeats").select("doc_id", "start", F.lit(1).alias("n_windows")))
    spans = settled.where("repeats").select("doc_id", "start", "n_windows").unionByName(windows) \
        .withColumn("last", F.col("start") + F.col("n_windows") + (length - 1))
    return by_document(docs, spans, "start", "last").mapInArrow(_cut, CUT_SCHEMA)


def kept_digest(cut: DataFrame) -> DataFrame:
    """The counts of each document with a digest of what it keeps."""
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"),
                      F.size("spans").cast("long").alias("n_spans"))
