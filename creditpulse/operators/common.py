"""Helpers shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def reusable(df: DataFrame) -> DataFrame:
    """Materialize an intermediate that a plan reads more than once, and cut its lineage.

    The rows are written once as a Parquet table under the shared folder the
    session names in ``spark.checkpoint.dir`` and read back, so the raw input
    is decoded once, each reader scans only the columns it needs, and the
    result survives lost executors.  Without that setting, or for a stream,
    the frame is returned as it is and is recomputed per use.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        return df
    path = f"{folder.rstrip('/')}/reuse-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
