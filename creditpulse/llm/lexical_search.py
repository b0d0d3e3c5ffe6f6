"""Rank documents for search items by the terms they share, weighted like BM25 in whole numbers.

The counts of the searched terms are taken from every document once.  Blocks of
documents are then held as K2-treaps: quadtrees over the grid of terms and
documents that store, for every non-empty square, the greatest impact in it.
An item follows the rows of its terms down the tree together; the weighted sum
of their maxima bounds what any document of a range can score, so ranges are
opened best first and left alone once they cannot reach the item's best
documents so far.

Defined results: a NULL or empty text has no terms and is never found; rows
without doc_id or item_id are left out.  Different texts of one item_id are
searched together, equal ones count once.  Repeated documents are found each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.llm import text_arrays as ta
from creditpulse.operators.common import reusable

# Terms are made of ASCII letters, digits and everything beyond ASCII.
NOT_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
COUNT_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
SCORE_SCHEMA = "item_id long, doc_id long, score long"
OPENED_AT_ONCE = 128


@dataclass(frozen=True)
class SearchSpec:
    """Documents per item, the term counts held in one tree (about), and the most terms of items searched in one pass."""

    top: int = 20
    block_counts: int = 1 << 21
    pass_terms: int = 1 << 21


@dataclass(frozen=True)
class Search:
    """Items as rows of the grid with weights, and the statistics that impacts need."""

    row: np.ndarray  # of each searched term
    items: list[tuple[int, np.ndarray, np.ndarray]]  # item_id, rows, weights
    documents: int
    terms: int
    spec: SearchSpec


class ImpactTree:
    """Squares of all sizes in one numbering, a square's parts one after the other; number ``empty`` stands for none."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.depth = int(max(row.max(), column.max(), 1)).bit_length()
        place = np.zeros(len(row), dtype=np.int64)
        for bit in range(self.depth):
            place |= ((row >> bit & 1) << (2 * bit + 1)) | ((column >> bit & 1) << (2 * bit))
        order = np.argsort(place)
        place, best = place[order], impact[order].astype(np.int64)
        levels = [(np.zeros(len(best), dtype=np.uint8), np.zeros(len(best), dtype=np.int64), best)]
        for _ in range(self.depth):
            above = place >> 2
            first = np.flatnonzero(np.concatenate(([True], above[1:] != above[:-1])))
            parts = np.bitwise_or.reduceat((1 << (place & 3)).astype(np.uint8), first)
            levels.append((parts, first, np.maximum.reduceat(levels[-1][2], first)))
            place = above[first]
        levels.reverse()
        begins = np.cumsum([len(best) for _, _, best in levels])
        self.empty = int(begins[-1])
        self.parts = np.concatenate([parts for parts, _, _ in levels] + [[0]]).astype(np.uint8)
        self.first = np.concatenate([first + begin for (_, first, _), begin in zip(levels, begins)] + [[0]]).astype(np.int32)
        self.best = np.concatenate([best for _, _, best in levels] + [[0]]).astype(np.int32)

    def _halves(self, squares: np.ndarray, row_bit: np.ndarray) -> np.ndarray:
        """The squares below, on the rows' side, of the first and then the second half of each range."""
        out = []
        for half in (0, 1):
            part = (2 * row_bit + half).astype(np.uint8)
            parts = self.parts[squares]
            before = np.bitwise_count(parts & ((np.uint8(1) << part) - np.uint8(1)))
            out.append(np.where(parts >> part & 1, self.first[squares] + before, self.empty))
        return np.concatenate(out)

    def search(self, rows: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the best columns, with all that tie; only scores of ``least`` or more."""
        squares = np.zeros((1, len(rows)), dtype=np.int64)
        bound, level, column = self.best[squares] @ weights, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        while True:
            alive = bound >= least
            squares, bound, level, column = squares[alive], bound[alive], level[alive], column[alive]
            if not len(bound):
                return found, scores
            opened = np.zeros(len(bound), dtype=bool)
            opened[np.argpartition(-bound, OPENED_AT_ONCE - 1)[:OPENED_AT_ONCE] if len(bound) > OPENED_AT_ONCE else slice(None)] = True
            now = level[opened]
            below = self._halves(squares[opened], rows >> (self.depth - 1 - now)[:, None] & 1)
            reach, twice = self.best[below] @ weights, np.concatenate((now, now)) + 1
            half = np.concatenate((2 * column[opened], 2 * column[opened] + 1))
            done = (twice == self.depth) & (reach >= least)
            if done.any():
                found, scores = np.concatenate((found, half[done])), np.concatenate((scores, reach[done]))
                if len(scores) >= top:
                    least = max(least, int(np.partition(scores, len(scores) - top)[len(scores) - top]))
                    found, scores = found[scores >= least], scores[scores >= least]
            goes_on = (twice < self.depth) & (reach >= least)
            squares = np.concatenate((squares[~opened], below[goes_on]))
            bound = np.concatenate((bound[~opened], reach[goes_on]))
            level = np.concatenate((level[~opened], twice[goes_on]))
            column = np.concatenate((column[~opened], half[goes_on]))


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, last row + 1, the hash of every term, and where each text's terms begin."""
    for lo, hi, data, offsets in ta.text_blocks(texts):
        low = ta.LOWER[data]
        starts, ends, bounds = ta.words(low, offsets, NOT_TERM)
        yield lo, hi, ta.word_hashes(low, starts, ends), bounds


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, terms, bounds in _terms(batch.column(1)):
            item = np.repeat(np.arange(lo, hi), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(item)), pa.array(terms.view(np.int64))], names=["item_id", "term"])


def _count(batches: Iterator[pa.RecordBatch], searched: Broadcast) -> Iterator[pa.RecordBatch]:
    """How often each text has each searched term, by the term's number."""
    known = searched.value
    for batch in batches:
        for lo, hi, terms, bounds in _terms(batch.column(1)):
            number = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            hit = np.flatnonzero(known[number] == terms)
            doc = np.repeat(np.arange(hi - lo), np.diff(bounds))[hit]
            cell, count = np.unique(doc * len(known) + number[hit], return_counts=True)
            begins = pa.array(np.searchsorted(cell, np.arange(hi - lo + 1) * len(known)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(begins, pa.array((cell % len(known)).astype(np.int32))),
                 pa.ListArray.from_arrays(begins, pa.array(count.astype(np.int32)))], names=["doc_id", "n_terms", "terms", "counts"])


def _impact(count: np.ndarray, length: np.ndarray, search: Search) -> np.ndarray:
    count = count.astype(np.int64)
    return 1_000_000_000 * count // (1000 * count + 12 * (75 + 25 * length * search.documents // search.terms))


def _blocks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch["terms"].flatten())
        if size >= least:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _search(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """The best documents of one partition for every item."""
    search: Search = shared.value
    top = search.spec.top
    best = {item: (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for item, _, _ in search.items}
    for block in _blocks(batches, search.spec.block_counts):
        ids, length, terms, counts = (block[c].chunk(0) for c in ("doc_id", "n_terms", "terms", "counts"))
        ids, column = ids.to_numpy(), np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
        impact = _impact(counts.flatten().to_numpy(), length.to_numpy()[column], search)
        tree = ImpactTree(search.row[terms.flatten().to_numpy()], column, impact)
        for item, rows, weights in search.items:
            docs, scores = best[item]
            column, reached = tree.search(rows, weights, top, max(int(scores[-1]) if len(scores) == top else 0, 1))
            docs, scores = np.concatenate((docs, ids[column])), np.concatenate((scores, reached))
            order = np.lexsort((docs, -scores))[:top]
            best[item] = docs[order], scores[order]
    for item, (docs, scores) in best.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), item)), pa.array(docs), pa.array(scores)], names=["item_id", "doc_id", "score"])


def _search_part(docs: DataFrame, wanted: pa.Table, spec: SearchSpec) -> DataFrame:
    """Scores of the best documents of every partition for the given (item_id, term, repeats)."""
    context = docs.sparkSession.sparkContext
    known, number = np.unique(wanted["term"].to_numpy().view(np.uint64), return_inverse=True)
    counted = reusable(docs.mapInArrow(partial(_count, searched=context.broadcast(known)), COUNT_SCHEMA))
    documents, terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    having = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    frequency = np.zeros(len(known), dtype=np.int64)
    frequency[having["term"].to_numpy()] = having["n"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()], dtype=np.int64)
    # Rows of equally frequent terms lie side by side, so that large squares bound them well.
    row = np.argsort(np.argsort(frequency, kind="stable"))
    order = np.argsort(wanted["item_id"].to_numpy(), kind="stable")
    item, number, repeats = wanted["item_id"].to_numpy()[order], number[order], wanted["repeats"].to_numpy()[order]
    begins = np.flatnonzero(np.concatenate(([True], item[1:] != item[:-1])))
    items = [(int(item[a]), row[number[a:b]], weight[number[a:b]] * repeats[a:b]) for a, b in zip(begins, [*begins[1:], len(item)])]
    search = context.broadcast(Search(row, items, documents, max(terms, 1), spec))
    return counted.mapInArrow(partial(_search, shared=search), SCORE_SCHEMA)


def rank_documents(docs: DataFrame, items: DataFrame, spec: SearchSpec = SearchSpec()) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of each item's best documents; equal scores by doc_id.

    Items are searched together in passes over the documents, each with a
    bounded number of terms (or one item).
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    searched = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    terms = reusable(searched.mapInArrow(_item_terms, "item_id long, term long").groupBy("item_id", "term").agg(F.count("*").alias("repeats")))
    total, count = terms.agg(F.count("*"), F.count_distinct("item_id")).first()
    passes = 1
    while total and passes < count and terms.groupBy(F.expr(f"pmod(xxhash64(item_id), {passes})")).count().agg(F.max("count")).first()[0] > spec.pass_terms:
        passes *= 2
    scored = docs.sparkSession.createDataFrame([], SCORE_SCHEMA)
    for number in range(passes):
        wanted = terms.where(F.expr(f"pmod(xxhash64(item_id), {passes}) = {number}")).toArrow()
        if len(wanted):
            scored = scored.union(_search_part(texts, wanted, spec))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= spec.top).select("item_id", "rank", "doc_id", "score")
