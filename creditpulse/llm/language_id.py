"""Predict a document's language from hashed character n-grams with naive Bayes.

Training counts n-grams per language in every partition and adds them up in
Spark.  The matrix of log-probabilities (n-gram buckets x languages) is bounded
by ``cells``: the more languages, the fewer buckets.  It is broadcast and scores
whole batches of texts: each text adds up the matrix rows of the n-grams it has.

Defined results: a NULL text or one without a letter is ``und`` with score 0,
as is every text when nothing was learned.  A text too short for an n-gram is
judged by the languages' frequencies.  Repeated rows count one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creditpulse.llm import text_arrays as ta
from creditpulse.llm.selection import fresh_name

UNKNOWN = "und"
SPACE = 32
LANGUAGES_AT_ONCE = 8
COUNT_SCHEMA = "lang string, bucket int, n long"
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


@dataclass(frozen=True)
class NgramSpec:
    """``buckets`` for up to cells / buckets languages, fewer for more."""

    sizes: tuple[int, ...] = (1, 2, 3)
    buckets: int = 1 << 15
    smoothing: float = 0.5
    cells: int = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob`` has a row per bucket and a column per language; ``log_prior`` one value per language."""

    spec: NgramSpec
    languages: tuple[str, ...]
    log_prob: np.ndarray
    log_prior: np.ndarray


def _folded() -> np.ndarray:
    """Lower-case letters; everything else is a space.  No letters are assigned beyond the first four planes."""
    table = np.full((1 << 18) + 1, SPACE, dtype=np.uint64)
    for code in range(1 << 18):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


FOLDED = _folded()


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of a block, and where each document begins among them."""
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    return FOLDED[np.minimum(codes, len(FOLDED) - 1)], begins


def _ngrams(letters: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """Bucket of the n-gram at every place."""
    n = max(len(letters) - size + 1, 0)
    h = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        h += letters[k:k + n] * _FACTORS[k]
        h ^= h >> np.uint64(29)
    h *= _FACTORS[3]
    return ((h >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch], spec: NgramSpec) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language of one partition; bucket -1 counts documents."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(1).to_pylist()
        for lo, hi, data, offsets in ta.text_blocks(batch.column(0)):
            letters, begins = _letters(data, offsets)
            names = {name: k for k, name in enumerate(sorted(set(langs[lo:hi])))}
            code = np.array([names[x] for x in langs[lo:hi]])
            found = np.zeros((len(names), spec.buckets + 1), dtype=np.int64)
            found[:, -1] = np.bincount(code, minlength=len(names))
            for size in spec.sizes:
                place, doc = ta.places(begins, size)
                if len(place):
                    cell = code[doc] * (spec.buckets + 1) + _ngrams(letters, size, spec.buckets)[place]
                    found += np.bincount(cell, minlength=found.size).reshape(found.shape)
            for name, row in zip(names, found):
                total[name] = total.get(name, 0) + row
    for name, row in total.items():
        bucket = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(bucket), pa.string()),
             pa.array(np.where(bucket == spec.buckets, -1, bucket).astype(np.int32)), pa.array(row[bucket])],
            names=["lang", "bucket", "n"])


def train(labelled: DataFrame, spec: NgramSpec = NgramSpec()) -> LanguageModel:
    """Learn from the rows of ``text`` and ``lang`` that have both."""
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")) \
        .where("text IS NOT NULL AND lang IS NOT NULL")
    most = rows.agg(F.count_distinct("lang")).first()[0]
    while spec.buckets > 1 and spec.buckets * most > spec.cells:
        spec = replace(spec, buckets=spec.buckets // 2)
    table = rows.mapInArrow(partial(_counts, spec=spec), COUNT_SCHEMA).groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(set(table["lang"].to_pylist())))
    column = {x: k for k, x in enumerate(languages)}
    seen = np.zeros((spec.buckets + 1, len(languages)))
    seen[table["bucket"].to_numpy(), [column[x] for x in table["lang"].to_pylist()]] = table["n"].to_numpy()
    ngrams = seen[:-1] + spec.smoothing
    return LanguageModel(spec, languages, np.log(ngrams / ngrams.sum(axis=0)), np.log(seen[-1] / seen[-1].sum()))


def score_texts(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Predicted language and its posterior probability for each text."""
    names = np.full(len(texts), UNKNOWN, dtype=object)
    score = np.zeros(len(texts))
    if not model.languages:
        return names, score
    for lo, hi, data, offsets in ta.text_blocks(texts):
        letters, begins = _letters(data, offsets)
        points = np.tile(model.log_prior, (hi - lo, 1))
        for size in model.spec.sizes:
            place, doc = ta.places(begins, size)
            if len(place):
                first = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
                bucket = _ngrams(letters, size, model.spec.buckets)[place]
                for some in range(0, len(model.languages), LANGUAGES_AT_ONCE):
                    now = slice(some, some + LANGUAGES_AT_ONCE)
                    points[doc[first], now] += np.add.reduceat(model.log_prob[:, now][bucket], first, axis=0)
        best = points.argmax(axis=1)
        sure = 1 / np.exp(points - points.max(axis=1, keepdims=True)).sum(axis=1)
        letter_count = np.concatenate(([0], np.cumsum(letters != SPACE)))[begins]
        has_letter = np.diff(letter_count) > 0
        names[lo:hi][has_letter] = np.array(model.languages, dtype=object)[best[has_letter]]
        score[lo:hi][has_letter] = sure[has_letter]
    return names, score


def _predict(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, score = score_texts(model.value, batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score)],
                                         names=["doc_id", "lang_pred", "score"])


def has_letters(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter."""
    found = np.zeros(len(texts), dtype=bool)
    for lo, hi, data, offsets in ta.text_blocks(texts):
        letters, begins = _letters(data, offsets)
        found[lo:hi] = np.diff(np.concatenate(([0], np.cumsum(letters != SPACE)))[begins]) > 0
    return found


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(_predict, model=shared), "doc_id long, lang_pred string, score double")


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows, with all their columns, whose text has a letter; a NULL ``lang`` becomes the predicted language.

    When nothing was learned, ``lang`` stays as it is.  Only texts go to Python,
    and only languages come back.
    """
    shared, found = docs.sparkSession.sparkContext.broadcast(model), fresh_name(docs, "found_language")

    def language(texts: pa.Array) -> pa.Array:
        if not shared.value.languages:
            return pa.array(np.where(has_letters(texts), UNKNOWN, None), pa.string())
        names, score = score_texts(shared.value, texts)
        return pa.array(np.where(score > 0, names, None), pa.string())

    # A deterministic function would be called once for the filter and again for the column.
    identify = F.arrow_udf(language, StringType()).asNondeterministic()
    rows = docs.withColumn(found, identify(F.col("text").cast("string"))).where(F.col(found).isNotNull())
    learned = F.col(found) if model.languages else F.lit(None)
    return rows.withColumn("lang", F.coalesce("lang", learned.cast(docs.schema["lang"].dataType))).drop(found)
