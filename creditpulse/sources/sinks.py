"""Writers at the edges: topic folders, key-value hashes, JDBC tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def write_to_topic_folders(routed: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """One folder per topic (``topic=<name>``), as JSON lines of key, value and event fields."""
    routed.write.mode(mode).partitionBy("topic").json(out_dir)


def write_to_kafka(routed: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, key, value) rows; needs the Spark Kafka connector on the classpath."""
    (routed.selectExpr("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def upsert_hashes(hashes: DataFrame, client_factory: Callable[[], Any], batch_size: int = 500) -> None:
    """Write each (key, fields) row to a key-value store, one hash per key.

    ``client_factory`` builds a client inside each task; the client needs
    ``hset(key, mapping)`` and may offer ``pipeline()`` for batching.  Each
    task writes its own partition, so no row passes through the driver.
    """
    def write_partition(rows) -> None:
        client = client_factory()
        pipe = client.pipeline() if hasattr(client, "pipeline") else client
        n = 0
        for row in rows:
            pipe.hset(row["key"], mapping=dict(row["fields"]))
            n += 1
            if pipe is not client and n % batch_size == 0:
                pipe.execute()
        if pipe is not client:
            pipe.execute()
        if hasattr(client, "close"):
            client.close()

    hashes.foreachPartition(write_partition)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table in parallel slices of a numeric column (one query per slice)."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a database table; a failed write raises."""
    df.write.mode("append").jdbc(url, table, properties=properties)
