"""Table checks: conformance to declared defaults, rule violations, row counts, inspection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column defaults of the core tables, used when a column is absent.
COLUMN_DEFAULTS: dict[str, tuple[str, T.DataType]] = {
    "currency": ("INR", T.StringType()),
    "status": ("success", T.StringType()),
    "preferred_channel": ("app", T.StringType()),
    "balance": ("0.00", T.DecimalType(15, 2)),
    "product_holdings": ("{}", T.StringType()),
}


def conform_table(df: DataFrame, columns: list[str], defaults: dict = COLUMN_DEFAULTS) -> DataFrame:
    """Add each absent column with its default (NULL when it has none); present columns are kept."""
    out = df
    for c in columns:
        if c not in df.columns:
            value, dtype = defaults.get(c, (None, T.StringType()))
            out = out.withColumn(c, F.lit(value).cast(dtype))
    return out


def _row(table: str, rule: str, column: str, count: Column) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
            count.cast("bigint").alias("violations")]


def not_null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: rows where it is NULL (absent columns count every row)."""
    aggs = [F.sum(F.col(c).isNull().cast("long")).alias(c) for c in columns]
    totals = df.agg(*aggs)
    return reduce(DataFrame.unionByName, [totals.select(*_row(table, "not_null", c, F.coalesce(F.col(c), F.lit(0))))
                                          for c in columns])


def duplicate_key_count(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose non-NULL key value occurs more than once."""
    dup = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > 1).agg(F.sum("_n").alias("_v")))
    return dup.select(*_row(table, "duplicate_key", key, F.coalesce(F.col("_v"), F.lit(0))))


def foreign_key_count(df: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows with a non-NULL value absent from the parent key.

    Child rows are first counted per value (map-side), so the anti-join
    moves one row per distinct value, however skewed the child is.
    """
    per_value = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    missing = per_value.join(keys, column, "left_anti").agg(F.sum("_n").alias("_v"))
    return missing.select(*_row(table, "foreign_key", column, F.coalesce(F.col("_v"), F.lit(0))))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """At most n unchanged rows, for inspection."""
    return df.limit(n)
