"""Running totals in a seeded random order, without sorting a group in one task.

Rows are cut into equal slices of the order; the totals of the slices (a table
of at most groups x slices rows) say where each slice begins, so a group with a
third of all rows is summed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024


def hash_slice(hashed: Column) -> Column:
    """Slice 0..SLICES-1 of a 64-bit hash, growing with its unsigned value."""
    return F.shiftrightunsigned(hashed, 64 - (SLICES - 1).bit_length())


def running_total(rows: DataFrame, groups: Sequence[str], slice_: Column, order: Sequence[str], value: str) -> DataFrame:
    """Add ``before`` (sum of ``value`` over the group's earlier rows) and ``group_total``.

    ``slice_`` must not decrease along ``order``.  NULL groups are groups of their own.
    """
    keys = [*groups, "slice"]
    rows = rows.withColumn("slice", slice_)
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("slice_total"))
    in_group = Window.partitionBy(*groups)
    begins = totals.select(
        *(F.col(k).alias(f"{k}_key") for k in keys),
        (F.sum("slice_total").over(in_group.orderBy("slice")) - F.col("slice_total")).alias("slice_before"),
        F.sum("slice_total").over(in_group).alias("group_total"))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_key")) for k in keys]
    in_slice = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(begins, same)
            .withColumn("before", F.col("slice_before") + F.sum(value).over(in_slice) - F.col(value))
            .drop(*(f"{k}_key" for k in keys), "slice", "slice_before"))
