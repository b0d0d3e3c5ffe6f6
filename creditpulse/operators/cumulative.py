"""Per-key cumulative totals evaluated at arbitrary probe times, split by time bucket.

Every trailing-window feature here is additive, so a window total is a
difference of two cumulative totals: sum over (lo, hi] = C(hi) - C(lo), where
C(x) sums the key's events with time <= x.

C is computed as a parallel prefix sum.  Events and probes are hashed on
(key, time bucket); each bucket gets a local running total (a range frame, so
events at the probe's own time count), and the totals of all earlier buckets
of the key are added from a small per-bucket table.  A key with a large share
of all rows is thus spread over as many tasks as it has buckets, and each row
is processed once instead of once per window it falls in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.operators.common import reusable


def cumulative_at(rows: DataFrame, key: str, time_col: str, measures: list[str], bucket_ms: int) -> DataFrame:
    """Cumulative event totals at each probe row.

    ``rows`` holds events and probes together: ``key``, ``time_col`` (epoch
    ms), ``_probe`` (true for probes), the measure columns (0 on probes) and
    any tag columns.  Returns the probe rows with, per measure, the sum over
    the key's events whose time is <= the probe's time.

    ``rows`` is read twice, so callers pass rows derived from a
    ``reusable`` frame; then the source is decoded once.  A window per
    (key, bucket) gives local running totals (a range frame, so events at
    the probe's time count), and a combining aggregate gives bucket totals
    whose exclusive prefix per key is added back.
    """
    tags = [c for c in rows.columns if c not in (key, time_col, "_probe", *measures)]
    bucketed = rows.withColumn("_bucket", F.floor(F.col(time_col) / F.lit(bucket_ms)).cast("long"))

    local_w = (Window.partitionBy(key, "_bucket").orderBy(time_col)
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.select(key, "_bucket", time_col, "_probe", *tags,
                            *[F.sum(m).over(local_w).alias(m) for m in measures])

    totals = bucketed.groupBy(key, "_bucket").agg(*[F.sum(m).alias(m) for m in measures])
    before_w = (Window.partitionBy(key).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(key, "_bucket", *[F.coalesce(F.sum(m).over(before_w), F.lit(0)).alias(f"_off_{m}")
                                              for m in measures])

    joined = local.filter(F.col("_probe")).join(offsets, [key, "_bucket"], "left")
    return joined.select(key, time_col, *tags,
                         *[(F.col(m) + F.coalesce(F.col(f"_off_{m}"), F.lit(0))).alias(m) for m in measures])


def with_previous(rows: DataFrame, key: str, bucket: str, order: str, values: list[str]) -> DataFrame:
    """Add ``previous``: the ``values`` of the key's row before this one, NULL on its first.

    ``order`` is unique within a key and ``bucket`` does not decrease along
    it.  A bucket's first row takes the last one of the bucket before, so a
    busy key is sorted in as many tasks as it has buckets.
    """
    rows = reusable(rows)
    inside = rows.withColumn("_inside", F.lag(F.struct(*values)).over(Window.partitionBy(key, bucket).orderBy(order)))
    lasts = rows.groupBy(key, bucket).agg(F.max_by(F.struct(*values), F.col(order)).alias("_last"))
    earlier = lasts.select(key, bucket, F.lag("_last").over(Window.partitionBy(key).orderBy(bucket)).alias("_earlier"))
    return inside.join(earlier, [key, bucket]).select(*rows.columns, F.coalesce("_inside", "_earlier").alias("previous"))


def running_sum(rows: DataFrame, key: str, bucket: str, order: list[str], measures: list[str]) -> DataFrame:
    """Running totals per key in a strict order, as a prefix sum split by ``bucket``.

    ``bucket`` must be non-decreasing along ``order`` within a key (a time
    bucket of the leading order column).  Each row gets, per measure, the
    sum over the key's rows up to and including itself.
    """
    rows = reusable(rows)
    local_w = (Window.partitionBy(key, bucket).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.select("*", *[F.sum(m).over(local_w).alias(f"_run_{m}") for m in measures])
    totals = rows.groupBy(key, bucket).agg(*[F.sum(m).alias(m) for m in measures])
    before_w = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, bucket, *[F.coalesce(F.sum(m).over(before_w), F.lit(0)).alias(f"_off_{m}")
                                           for m in measures])
    joined = local.join(offsets, [key, bucket], "left")
    return joined.select(*rows.columns,
                         *[(F.col(f"_run_{m}") + F.coalesce(F.col(f"_off_{m}"), F.lit(0))).alias(f"running_{m}")
                           for m in measures])
