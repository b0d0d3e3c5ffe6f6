"""Find documents that repeat benchmark items, also where single words were changed.

Spaced seeds: each mask looks at some of the next words and ignores the others,
so a changed word at an ignored place does not hide a match.  Benchmark hashes
go into a bit filter of fixed size that every task holds; words of a document
that pass it are joined to the benchmark by hash, and the words around the hit
are compared one by one.  Whichever words were changed, within the bounds of
``SeedSpec``, one mask sees none of them.

Defined results: words are runs of letters and digits, compared in lower case.
A NULL or empty text and a NULL doc_id match nothing.  A benchmark item shorter
than the overlap has to occur whole, with one changed word for every five it
has.  Repeated rows give one result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.llm import text_arrays as ta
from creditpulse.llm.selection import bit_filter, passing, select_ids

NOT_WORD = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])
SEED_SCHEMA = "hash long, id long, place long, around binary, mask int"
MATCH_SCHEMA = "doc_id long, item_id long, first_word long, words int, equal_words int"


@dataclass(frozen=True)
class SeedSpec:
    """Masks (1: compared, 0: ignored), and the overlap that counts: so many words, so many of them changed.

    The masks find every pair of changes in ten words, and every single change
    in nine.  Items of fewer than ``least`` words have masks of their own length.
    Overlaps count as contamination from ``dropped_from`` equal words on, so that
    items of a few common words are reported but cost no document.
    """

    masks: tuple[str, ...] = ("1101111", "1111011", "111111", "110101011", "1110000111")
    overlap: int = 12
    changed: int = 2
    least: int = 9
    dropped_from: int = 8

    @property
    def span(self) -> int:
        return max(map(len, self.masks))

    @property
    def all_masks(self) -> tuple[str, ...]:
        """``masks``, then those that cover a whole short item."""
        return self.masks + tuple(m for n in range(1, self.least) for m in whole_masks(n))


def whole_masks(words: int) -> list[str]:
    """Masks of a short item: all of its words, or at least four of them with each word ignored by one mask."""
    if words < 5:
        return ["1" * words]
    count = -(-words // (words - 4))
    return ["".join("0" if k % count == n else "1" for k in range(words)) for n in range(count)]


def _small_letters() -> np.ndarray:
    """The small form of every letter and digit beyond ASCII, zero for all other characters; none are assigned past the fourth plane."""
    table = np.zeros((1 << 18) + 1, dtype=np.uint32)
    for code in range(128, 1 << 18):
        char = chr(code)
        if char.isalnum():
            small = char.lower()
            table[code] = ord(small) if len(small) == 1 and len(small.encode()) == len(char.encode()) else code
    return table


SMALL = _small_letters()


def plain_words(data: np.ndarray) -> np.ndarray:
    """The text in small letters with spaces for all characters that are no letters or digits; no byte moves.

    A capital whose small letter takes another number of bytes stays as it is.
    """
    low = ta.LOWER[data]
    lead = np.flatnonzero(low >= 0xC0)
    size = 2 + (low[lead] >= 0xE0) + (low[lead] >= 0xF0)
    for n in (2, 3, 4):
        at = lead[size == n]
        code = low[at].astype(np.uint32) & (0x7F >> n)
        for k in range(1, n):
            code = (code << 6) | (low[at + k] & 0x3F)
        small = SMALL[np.minimum(code, len(SMALL) - 1)]
        known = small > 0
        for k in range(n - 1, 0, -1):
            low[at + k] = np.where(known, 0x80 | (small & 0x3F), ord(" "))
            small >>= 6
        low[at] = np.where(known, (0xF00 >> n) & 0xFF | small, ord(" "))
    return low


def _seeds(batches: Iterator[pa.RecordBatch], spec: SeedSpec, known: Broadcast | None = None,
           short: frozenset[int] = frozenset()) -> Iterator[pa.RecordBatch]:
    """Masked hashes at every place, with the words around.

    With a filter, only hashes in it, and of the short items' masks only those
    numbered in ``short``.  Without one the texts are items, and a short item's
    mask covers it whole.
    """
    side = spec.overlap
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for lo, hi, data, offsets in ta.text_blocks(batch.column(1)):
            low = plain_words(data)
            starts, ends, bounds = ta.words(low, offsets, NOT_WORD)
            word = ta.word_hashes(low, starts, ends)
            found = []
            for number, mask in enumerate(spec.all_masks):
                whole = number >= len(spec.masks)
                if whole and known is not None and number not in short:
                    continue
                place, doc = ta.places(bounds, len(mask))
                if whole and known is None:
                    same = np.diff(bounds)[doc] == len(mask)
                    place, doc = place[same], doc[same]
                h = np.full(max(len(word) - len(mask) + 1, 0), number, dtype=np.uint64)
                for k, bit in enumerate(mask):
                    if bit == "1":
                        h = (h + word[k:k + len(h)]) * np.uint64(0x9E3779B97F4A7C15)
                        h ^= h >> np.uint64(31)
                h = h[place]
                if known is not None:
                    hit = passing(known.value, h)
                    h, place, doc = h[hit], place[hit], doc[hit]
                found.append((h, place, doc, np.full(len(h), number, dtype=np.int32)))
            h, place, doc, masks = (np.concatenate(x) for x in zip(*found))
            near = place[:, None] + np.arange(-side, spec.span + side)
            inside = (near >= bounds[doc][:, None]) & (near < bounds[doc + 1][:, None])
            around = np.where(inside, np.append(word, np.uint64(0))[np.where(inside, near, 0)], np.uint64(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(h.view(np.int64)), pa.array(ids[lo:hi][doc]), pa.array(place - bounds[doc]),
                 pa.array([x.tobytes() for x in around], pa.binary()), pa.array(masks)],
                names=["hash", "id", "place", "around", "mask"])


def _verify(batches: Iterator[pa.RecordBatch], spec: SeedSpec) -> Iterator[pa.RecordBatch]:
    """The best stretch of ``overlap`` words around each hit; a shorter item is compared whole."""
    width = spec.span + 2 * spec.overlap
    for batch in batches:
        doc_id, place, item_id, doc, item = (batch.column(k) for k in range(5))
        a, b = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint64).reshape(-1, width) for x in (doc, item))
        there, equal = b != 0, (a == b) & (b != 0)
        sums = [np.concatenate((np.zeros((len(a), 1), dtype=int), np.cumsum(x, axis=1)), axis=1) for x in (there, equal)]
        size, same = (x[:, spec.overlap:] - x[:, :-spec.overlap] for x in sums)
        best = same.argmax(axis=1)
        row = np.arange(len(a))
        short = there.sum(axis=1) < spec.overlap
        size = np.where(short, there.sum(axis=1), spec.overlap)
        good = same[row, best] >= size - np.minimum(spec.changed, size // 5)
        first = place.to_numpy() + np.where(short, there.argmax(axis=1), best) - spec.overlap
        yield pa.RecordBatch.from_arrays(
            [doc_id, item_id, pa.array(first), pa.array(size.astype(np.int32)),
             pa.array(same[row, best].astype(np.int32))],
            names=["doc_id", "item_id", "first_word", "words", "equal_words"]).filter(pa.array(good))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, spec: SeedSpec = SeedSpec()) -> DataFrame:
    """doc_id and item_id that overlap, where the first overlap begins, and the most words that agree in a stretch."""
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string")).where("id IS NOT NULL")
    item_seeds = items.mapInArrow(partial(_seeds, spec=spec), SEED_SCHEMA)
    short = item_seeds.where(F.col("mask") >= len(spec.masks)).select("mask").distinct().collect()
    known = docs.sparkSession.sparkContext.broadcast(bit_filter(item_seeds.select("hash")))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).where("id IS NOT NULL")
    doc_seeds = texts.mapInArrow(partial(_seeds, spec=spec, known=known, short=frozenset(r.mask for r in short)), SEED_SCHEMA)
    hits = doc_seeds.alias("d").join(item_seeds.alias("b"), "hash") \
        .select("d.id", "d.place", F.col("b.id").alias("item_id"), "d.around", F.col("b.around").alias("item_around"))
    return hits.mapInArrow(partial(_verify, spec=spec), MATCH_SCHEMA).groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), F.max("equal_words").alias("equal_words"), F.count("*").alias("hits"))


def without_overlaps(docs: DataFrame, benchmark: DataFrame, spec: SeedSpec = SeedSpec()) -> DataFrame:
    """The documents, with all their columns, that repeat no benchmark item of ``spec.dropped_from`` words or more."""
    found = find_overlaps(docs, benchmark, spec).where(F.col("equal_words") >= spec.dropped_from)
    return select_ids(docs, found.select("doc_id"), keep=False)
