"""Stream sources, idempotent micro-batch sinks and run helpers.

Sinks are folders of micro-batch outputs (``batch=<id>``).  A replayed batch
rewrites its own folder, so restarts never duplicate rows, and readers merge
the batches by key (newest or first per key, as each sink defines).
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditpulse.schemas import TABLES
from creditpulse.sources import fs
from creditpulse.sources.tables import table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A file stream of one table with its declared schema: a folder of Parquet files or one file."""
    path = table_path(base_dir, name)
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """A file stream over a folder of Parquet files holding rows of table ``name``."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest"
                 ) -> DataFrame:
    """A topic read with the Kafka source, in the columns of the message tables.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("msg_timestamp"))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's checkpoint and sinks under the cluster's shared checkpoint folder.

    ``spark.checkpoint.dir`` names that folder; only a local session without
    it falls back to a new scratch folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for streaming jobs")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return f"{root.rstrip('/')}/{name}-{os.urandom(6).hex()}"


# Micro-batches between two snapshots of a keyed sink; a reader merges at most this many with the snapshot.
SNAPSHOT_EVERY = 32


class BatchSink:
    """Micro-batch outputs under ``<path>/batch=<id>``, rewritten whole when a batch is replayed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, df: DataFrame, batch_id: int, partition_by: str | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.folder(batch_id))

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def read_batches(self, batch_ids: Iterable[int], schema=None) -> DataFrame:
        """The rows of the given micro-batches alone; partitioned batches may be empty and need the schema."""
        reader = self.spark.read.option("basePath", self.path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[self.folder(b) for b in sorted(batch_ids)]).drop("batch")

    def _numbers(self, kind: str) -> list[int]:
        """Batch ids of the sink's folders of one kind, committed or not, in order."""
        return sorted(int(n.split("=")[1]) for n in fs.child_names(self.spark, self.path) if n.startswith(f"{kind}="))

    def batches(self, after: int = -1) -> list[str]:
        """Folders of the committed micro-batches with a greater id than ``after``."""
        names = [f"batch={b:012d}" for b in self._numbers("batch") if b > after]
        return [n for n in names if fs.committed(self.spark, f"{self.path}/{n}")]

    def newest_snapshot(self, before: int | None = None) -> int:
        """The batch id up to which the newest snapshot (older than ``before``) was written; -1 without one."""
        for upto in reversed(self._numbers("compacted")):
            if (before is None or upto < before) and fs.committed(self.spark, f"{self.path}/compacted={upto:012d}"):
                return upto
        return -1

    def read(self, schema=None, before_snapshot: int | None = None, before: int | None = None) -> DataFrame:
        """The newest compacted snapshot plus every committed batch after it, with ``batch`` as a column.

        A batch folder becomes visible when its write commits; a replayed
        batch replaces its folder, so no row is read twice.  Snapshots from
        ``before_snapshot`` on are left out.  ``before`` leaves out that batch
        and later ones: what a replayed batch first saw.
        """
        upto = self.newest_snapshot(before_snapshot if before is None else before)
        done = upto >= 0
        newer = [n for n in self.batches(upto) if before is None or int(n.split("=")[1]) < before]
        parts = []
        if done:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            parts.append(reader.parquet(f"{self.path}/compacted={upto:012d}").withColumn("batch", F.lit(upto)))
        if newer:
            reader = self.spark.read.option("basePath", self.path)
            if schema is not None:
                reader = reader.schema(schema)
            paths = [f"{self.path}/{n}" for n in newer]
            parts.append(reader.parquet(*paths).withColumn("batch", F.col("batch").cast("long")))
        if not parts:
            raise FileNotFoundError(f"no committed batches in {self.path}")
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)

    def compact(self, reduce) -> None:
        """Write ``reduce(read())`` as the snapshot readers start from, so reads stop growing with the run.

        ``reduce`` keeps the sink's per-key rule (first or newest per key) and
        must keep the sink's columns; the micro-batch folders are left as they are.
        """
        batches = self.batches(self.newest_snapshot() - 1)
        if not batches:
            return
        upto = int(batches[-1].split("=")[1])
        reduce(self.read(before_snapshot=upto)).drop("batch").write.mode("overwrite").parquet(
            f"{self.path}/compacted={upto:012d}")

    def fold(self, batch_id: int, reduce: Callable[[DataFrame], DataFrame]) -> None:
        """Called after each write of a keyed sink: every ``SNAPSHOT_EVERY`` batches, compact it."""
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            self.compact(reduce)

    def newest(self, keys: list[str], order: list[Column | str], schema=None) -> DataFrame:
        """One row per key: the greatest by ``order`` (later batches win ties)."""
        return newest_per_key(self.read(schema), keys, order)


def newest_per_key(rows: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One of a sink's rows per key: the greatest by ``order``; later batches win ties."""
    cols = [c for c in rows.columns if c not in (*keys, "batch")]
    rank = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order], F.col("batch"))
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def keep_newest(keys: list[str], order: list[Column | str]) -> Callable[[DataFrame], DataFrame]:
    """The rule of ``newest_per_key`` for folding a sink."""
    return lambda rows: newest_per_key(rows, keys, order)


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Input rows that stateful operators dropped as behind the watermark, over the run's progress."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) if isinstance(p, dict) else p.stateOperators:
            total += int(op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict)
                         else op.numRowsDroppedByWatermark)
    return total


def console_sink(df: DataFrame, output_mode: str = "append", rows: int = 20) -> StreamingQuery:
    """Print each micro-batch to the driver's standard output, for debugging a stream."""
    return (df.writeStream.format("console").outputMode(output_mode).option("truncate", "false")
            .option("numRows", rows).start())
