"""Keep or drop rows by a table of ids, whatever other columns the rows have, and filters of fixed size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25
BITMAP_BITS = 32768  # bits in one row of Spark's bitmap_construct_agg


def fresh_name(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the table has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def select_ids(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """The rows whose doc_id is (or is not) in the one column of ``ids``; NULL counts as an id."""
    name = fresh_name(docs, "selected_id")
    return docs.join(ids.toDF(name).distinct(), docs["doc_id"].eqNullSafe(F.col(name)), "left_semi" if keep else "left_anti")


def _bit_places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    h = hashes.view(np.uint64)
    return (h % np.uint64(bits)).astype(np.int64), ((h >> np.uint64(32)) % np.uint64(bits)).astype(np.int64)


def bit_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Filter over the one column of 64-bit hashes; its size does not depend on their number."""
    hashes = hashes.toDF("hash")
    places = F.array(F.expr(f"pmod(hash, {bits})"), F.expr(f"pmod(shiftrightunsigned(hash, 32), {bits})"))
    rows = hashes.select(F.explode(places).alias("bit")).groupBy(F.expr(f"bit div {BITMAP_BITS}").alias("part")) \
        .agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("map")).collect()
    out = np.zeros(bits // 8, dtype=np.uint8)
    for part, bitmap in rows:
        out[part * BITMAP_BITS // 8:(part + 1) * BITMAP_BITS // 8] = np.frombuffer(bitmap, dtype=np.uint8)
    return out


def passing(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that may be in the filter; none that is in it is missed."""
    first, second = _bit_places(hashes, 8 * len(known))
    hit = np.flatnonzero((known[first >> 3] >> (first & 7).astype(np.uint8)) & 1)
    return hit[((known[second[hit] >> 3] >> (second[hit] & 7).astype(np.uint8)) & 1).astype(bool)]


def _passing_rows(batches: Iterator[pa.RecordBatch], known: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pa.array(passing(known.value, batch.column(0).to_numpy(zero_copy_only=False))))


def likely_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose first column, a hash, is in the one column of ``wanted``, and few others.

    It spares a join from shuffling long rows that have no partner.
    """
    known = rows.sparkSession.sparkContext.broadcast(bit_filter(wanted))
    return rows.mapInArrow(partial(_passing_rows, known=known), rows.schema)
