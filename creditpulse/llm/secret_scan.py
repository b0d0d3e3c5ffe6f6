"""Find credentials in texts: fixed patterns, and strings that look random.

Three patterns give certain finds: a value assigned to a secret's name, an
access key, a long hexadecimal string.  Their values are the labelled random
strings, and long words and names the labelled ordinary ones; a Markov model of
character pairs is counted for each over the whole corpus.  Any other string of
letters and digits is a find if the random model explains it clearly better.

Defined results: positions are code points, end exclusive.  A NULL or empty
text has no finds.  Without labelled samples of both kinds there are only
pattern finds.  Repeated rows count one by one; a NULL doc_id stays NULL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpulse.llm import text_arrays as ta

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 8, 16, 32

SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
_CODE = np.full(256, len(SYMBOLS), dtype=np.int64)
_CODE[list(SYMBOLS)] = np.arange(len(SYMBOLS))
_NOT_SYMBOL = _CODE == len(SYMBOLS)
_NOT_HEX = np.array([b not in b"0123456789abcdef" for b in range(256)])
_DIGIT = np.array([*(chr(b).isdigit() for b in SYMBOLS), False])
_LETTER = np.array([*(chr(b).isalpha() for b in SYMBOLS), False])
_SWITCH = ((_DIGIT[:, None] & _LETTER) | (_LETTER[:, None] & _DIGIT)).ravel()  # pairs of a letter and a digit
SCAN_SCHEMA = "doc_id long, finds array<struct<kind:string,first:long,last:long>>"


@dataclass(frozen=True)
class RandomnessSpec:
    """Words of ``sample_length`` train the models; strings of ``min_length`` are judged, by mean log-ratio per pair."""

    sample_length: int = 8
    min_length: int = 16
    min_ratio: float = 0.5


def _pattern_finds(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Document, kind, first, last and where the value begins, in bytes of the block."""
    text, finds = data.tobytes(), []
    low = text.lower()
    named = any(x in low for x in ASSIGN_HINTS)
    if named or b"AKIA" in text:
        for doc, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if named and any(low.find(x, lo, hi) >= 0 for x in ASSIGN_HINTS):
                finds += [(doc, 0, *m.span(), m.start(2)) for m in ASSIGN.finditer(text, lo, hi)
                          if m.end(2) - m.start(2) >= MIN_VALUE]
            finds += [(doc, 1, *m.span(), m.start()) for m in ACCESS.finditer(text, lo, hi)
                      if m.end() - m.start() >= MIN_ACCESS]
    starts, ends, bounds = ta.words(data, offsets, _NOT_HEX)
    for k in np.flatnonzero(ends - starts >= MIN_HEX).tolist():
        doc = int(np.searchsorted(bounds, k, side="right")) - 1
        finds.append((doc, 2, int(starts[k]), int(ends[k]), int(starts[k])))
    return finds


def _other_strings(data: np.ndarray, offsets: np.ndarray, finds: list, least: int) -> tuple[np.ndarray, ...]:
    """Start, end and document of the strings of ``least`` symbols that touch no find."""
    starts, ends, bounds = ta.words(data, offsets, _NOT_SYMBOL)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    long_ = ends - starts >= least
    starts, ends, doc = starts[long_], ends[long_], doc[long_]
    taken = np.zeros(len(starts), dtype=bool)
    for _, _, first, last, _ in finds:
        taken[np.searchsorted(ends, first, side="right"):np.searchsorted(starts, last)] = True
    return starts[~taken], ends[~taken], doc[~taken]


def _pairs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell of every neighbouring pair inside the strings, and the string of each."""
    size = np.maximum(ends - starts - 1, 0)
    string = np.repeat(np.arange(len(starts)), size)
    at = np.arange(len(string)) - np.repeat(np.cumsum(size) - size, size) + starts[string]
    return codes[at] * (len(SYMBOLS) + 1) + codes[at + 1], string


def _count_pairs(batches: Iterator[pa.RecordBatch], spec: RandomnessSpec) -> Iterator[pa.RecordBatch]:
    cells = (len(SYMBOLS) + 1) ** 2
    total = np.zeros((2, cells), dtype=np.int64)
    for batch in batches:
        for _, _, data, offsets in ta.text_blocks(batch.column(0)):
            finds, codes = _pattern_finds(data, offsets), _CODE[data]
            starts, ends, _ = _other_strings(data, offsets, finds, spec.sample_length)
            cell, string = _pairs(codes, starts, ends)
            # A name may end in a number; a string that changes more often is no sample of either kind.
            named = np.bincount(string, _SWITCH[cell], len(starts)) <= 1
            total[0] += np.bincount(cell[named[string]], minlength=cells)
            if finds:
                values = np.array([(value, last) for _, _, _, last, value in finds])
                total[1] += np.bincount(_pairs(codes, values[:, 0], values[:, 1])[0], minlength=cells)
    for label in (0, 1):
        cell = np.flatnonzero(total[label])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), label, dtype=np.int32)),
                                          pa.array(cell.astype(np.int32)), pa.array(total[label][cell])],
                                         names=["label", "cell", "n"])


def train(docs: DataFrame, spec: RandomnessSpec = RandomnessSpec()) -> np.ndarray | None:
    """Log-ratio of each character pair, random over ordinary; None without samples of both kinds."""
    counts = docs.select(F.col("text").cast("string")).where("text IS NOT NULL") \
        .mapInArrow(partial(_count_pairs, spec=spec), "label int, cell int, n long") \
        .groupBy("label", "cell").agg(F.sum("n").alias("n")).toArrow()
    side = len(SYMBOLS) + 1
    seen = np.zeros((2, side * side))
    seen[counts["label"].to_numpy(), counts["cell"].to_numpy()] = counts["n"].to_numpy()
    if not seen.sum(axis=1).all():
        return None
    chance = seen.reshape(2, side, side) + 0.5
    chance /= chance.sum(axis=2, keepdims=True)
    return (np.log(chance[1]) - np.log(chance[0])).ravel()


def _scan(batches: Iterator[pa.RecordBatch], spec: RandomnessSpec, ratio: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for lo, _, data, offsets in ta.text_blocks(batch.column(1)):
            finds = _pattern_finds(data, offsets)
            if ratio.value is not None:
                starts, ends, doc = _other_strings(data, offsets, finds, spec.min_length)
                cell, string = _pairs(_CODE[data], starts, ends)
                mean = np.bincount(string, ratio.value[cell], len(starts)) / np.maximum(ends - starts - 1, 1)
                finds += [(int(doc[k]), 3, int(starts[k]), int(ends[k]), 0) for k in np.flatnonzero(mean >= spec.min_ratio)]
            if not finds:
                continue
            point = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            for doc, kind, first, last, _ in sorted(finds, key=lambda x: (x[0], x[2], x[1])):
                begin = point[offsets[doc]]
                out[lo + doc].append({"kind": KINDS[kind], "first": int(point[first] - begin), "last": int(point[last] - begin)})
        kind = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], names=["doc_id", "finds"])


def find_secrets(docs: DataFrame, spec: RandomnessSpec = RandomnessSpec()) -> DataFrame:
    """doc_id and ``finds`` (kind, first, last), ordered by start, then by kind as in ``KINDS``."""
    ratio = docs.sparkSession.sparkContext.broadcast(train(docs, spec))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(_scan, spec=spec, ratio=ratio), SCAN_SCHEMA)


def _listed(finds: Column) -> Column:
    return F.array_join(F.transform(finds, lambda x: F.concat_ws(":", x["kind"], x["first"], x["last"])), ",")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts of the pattern finds, a digest of their places, and all places."""
    finds = F.col("finds")

    def count_of(kind: str) -> Column:
        return F.size(F.filter(finds, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(finds, lambda x: x["kind"] != "random")
    return found.select("doc_id", count_of("assign"), count_of("access"), count_of("hex"),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(finds).alias("spans"), count_of("random"))
