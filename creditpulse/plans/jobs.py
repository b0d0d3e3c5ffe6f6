"""Jobs that write: the offline history, the online store, score history, app tables and lookups.

Every write is idempotent: a run writes one folder named by its run id and a
rerun replaces exactly that folder, so reruns change nothing and failed
writes raise instead of being swallowed.  The online store is written as a
new snapshot folder per run, never over its own input.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.config import SERVICE, FeatureService
from creditpulse.functions.timecols import from_millis, to_millis, utc_date
from creditpulse.operators import app as A
from creditpulse.operators import lookup as L
from creditpulse.operators import nightly as N
from creditpulse.operators import store as ST
from creditpulse.operators import transactions as TX
from creditpulse.operators.common import reusable
from creditpulse.operators.rolling import late_corrections
from creditpulse.plans import features as PF
from creditpulse.plans import transactions as PT
from creditpulse.schemas import RISK_SCORES, TABLES
from creditpulse.sources import fs
from creditpulse.sources.tables import Tables
from creditpulse.streaming.common import BatchSink, work_dir


def _stamp(t: dt.datetime) -> str:
    return t.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


class FeatureHistory:
    """The offline history: a base table plus one folder per appended run (``run=<id>``)."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark, self.path, self.base = spark, path, base

    def append(self, rows: DataFrame, run_id: str) -> None:
        """Write a run's rows; a rerun with the same id replaces them instead of adding copies."""
        rows.select(*TABLES["feature_history"].fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/run={run_id}")

    def runs(self) -> list[str]:
        return [n.split("=", 1)[1] for n in fs.child_names(self.spark, self.path)
                if n.startswith("run=") and fs.committed(self.spark, f"{self.path}/{n}")]

    def read(self) -> DataFrame:
        """The base table and every committed run, in one scan of the run folders."""
        cols = TABLES["feature_history"].fieldNames()
        parts = [] if self.base is None else [self.base.select(*cols)]
        if committed := self.runs():
            runs = (self.spark.read.option("basePath", self.path).schema(TABLES["feature_history"])
                    .parquet(*[f"{self.path}/run={run}" for run in committed]))
            parts.append(runs.select(*cols))
        if not parts:
            return self.spark.createDataFrame([], TABLES["feature_history"])
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


class OnlineStore:
    """Online store snapshots, one folder per materialization end (``end=<epoch ms>``)."""

    def __init__(self, spark: SparkSession, path: str, service: FeatureService = SERVICE):
        self.spark, self.path, self.service = spark, path, service

    def ends(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in fs.child_names(self.spark, self.path)
                      if n.startswith("end=") and fs.committed(self.spark, f"{self.path}/{n}"))

    def last_end(self) -> int | None:
        ends = self.ends()
        return ends[-1] if ends else None

    def read(self, end_ms: int | None = None) -> DataFrame:
        end_ms = end_ms if end_ms is not None else self.last_end()
        return self.spark.read.parquet(f"{self.path}/end={end_ms}")

    def materialize(self, history: DataFrame, end: dt.datetime) -> DataFrame:
        """Upsert rows of (last end, end] into the store and write it as the snapshot of ``end``.

        A first run starts one TTL back from ``end``; a rerun with the same
        end returns the stored snapshot unchanged.  Rows past their TTL at
        ``end`` are dropped from the snapshot.
        """
        end_ms = to_millis(end)
        prev = self.last_end()
        if prev is not None and prev == end_ms:
            return self.read(end_ms)
        if prev is not None and prev > end_ms:
            raise ValueError(f"store already materialized up to {prev}, later than {end_ms}")
        if prev is None:
            merged = ST.materialize(history, end, service=self.service)
        else:
            newer = history.filter(F.col("feature_timestamp") > from_millis(F.lit(prev)))
            incoming = ST.materialize(newer, end, start=dt.datetime.fromtimestamp(prev / 1000, dt.timezone.utc),
                                      service=self.service)
            merged = ST.upsert_store(self.read(prev), incoming, self.service)
        snapshot = ST.expire_store(merged, end, self.service)
        snapshot.write.mode("overwrite").parquet(f"{self.path}/end={end_ms}")
        return self.read(end_ms)


def append_nightly_features(spark: SparkSession, base_dir: str, history: FeatureHistory,
                            as_of: dt.datetime) -> None:
    t = Tables(spark, base_dir)
    batch = N.nightly_batch_features(t.customers, TX.flagged_transactions(t.txn_messages, t.merchant_risk), as_of)
    history.append(ST.history_rows_from_batch(batch), f"batch-{_stamp(as_of)}")


def nightly_refresh_job(spark: SparkSession, base_dir: str, warehouse: str, as_of: dt.datetime) -> DataFrame:
    """Append the night's batch features, then materialize the online store up to as_of."""
    t = Tables(spark, base_dir)
    history = FeatureHistory(spark, os.path.join(warehouse, "feature_history"), t.feature_history)
    append_nightly_features(spark, base_dir, history, as_of)
    return OnlineStore(spark, os.path.join(warehouse, "online_store")).materialize(history.read(), as_of)


def daily_refresh_series_job(spark: SparkSession, base_dir: str, warehouse: str, first: dt.datetime,
                             last: dt.datetime) -> DataFrame:
    """Nightly refresh for each day first..last in order; days already materialized are skipped."""
    store = OnlineStore(spark, os.path.join(warehouse, "online_store"))
    done = set(store.ends())
    for day in PF.refresh_days(first, last):
        if to_millis(day) not in done:
            nightly_refresh_job(spark, base_dir, warehouse, day)
    return store.read(to_millis(last))


def backfill_job(spark: SparkSession, base_dir: str, warehouse: str, start: dt.datetime,
                 end: dt.datetime) -> None:
    """Rebuild the streaming view's history for [start, end); a rerun replaces the same range."""
    t = Tables(spark, base_dir)
    history = FeatureHistory(spark, os.path.join(warehouse, "feature_history"), t.feature_history)
    history.append(PT.backfill_feature_history(spark, base_dir, start, end), f"backfill-{_stamp(start)}-{_stamp(end)}")


def append_risk_scores_job(spark: SparkSession, base_dir: str, warehouse: str, as_of: dt.datetime,
                           model_version: str = "rule-v1") -> DataFrame:
    """Append one scoring run to the score history; a rerun for the same time replaces it, whatever its model."""
    path = os.path.join(warehouse, "risk_scores", f"run={_stamp(as_of)}")
    PF.append_risk_scores(spark, base_dir, as_of, model_version).write.mode("overwrite").parquet(path)
    return spark.read.schema(RISK_SCORES).parquet(os.path.join(warehouse, "risk_scores"))


def trigger_interventions_job(spark: SparkSession, base_dir: str, warehouse: str, as_of: dt.datetime) -> DataFrame:
    """Append the outreach of one scoring run to the intervention history; a rerun replaces it."""
    path = os.path.join(warehouse, "interventions")
    PT.interventions_to_trigger(spark, base_dir, as_of).write.mode("overwrite").parquet(f"{path}/run={_stamp(as_of)}")
    return spark.read.parquet(path).drop("run")


def late_repair_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Repair what a live run left after its watermark dropped late transactions; returns the online store.

    The vectors of the dropped transactions, and those of later ones whose
    window holds a dropped one, are written to ``<out_dir>/vectors``.  Vectors
    that an earlier repair wrote are not written again.
    """
    f, late = PT.with_late_transactions(spark, base_dir)
    repairs = BatchSink(spark, f"{out_dir}/vectors")
    done, corrections = len(repairs.batches()), late_corrections(f, late)
    if done:
        corrections = corrections.join(repairs.newest(["txn_id"], []), corrections.columns, "left_anti")
    corrections = reusable(corrections)
    if not done or not corrections.isEmpty():
        repairs.write(corrections, done)
    return PT.repaired_store(f, late)


def email_change_job(spark: SparkSession, base_dir: str, out_dir: str, run_id: str = "current") -> DataFrame:
    """Write the updated customer table and its outbox events in one commit.

    Both come from the same accepted requests and are written as two
    partitions (``kind=customers`` and ``kind=outbox``) of a single write,
    so they become visible together.  Event ids are derived from change ids,
    so a rerun writes the same rows again.
    """
    t = Tables(spark, base_dir)
    requests = A.accepted_email_requests(t.app_customers, t.email_changes).cache()
    table = A.apply_email_updates(t.app_customers, requests).withColumn("kind", F.lit("customers"))
    events = A.outbox_updated(requests).withColumnRenamed("id", "event_id").withColumn("kind", F.lit("outbox"))
    both = table.unionByName(events, allowMissingColumns=True)
    path = os.path.join(out_dir, f"run={run_id}")
    both.write.mode("overwrite").partitionBy("kind").parquet(path)
    requests.unpersist()
    return read_email_change_table(spark, out_dir, run_id)


def read_email_change_table(spark: SparkSession, out_dir: str, run_id: str = "current") -> DataFrame:
    return (spark.read.parquet(os.path.join(out_dir, f"run={run_id}", "kind=customers"))
            .select("id", "name", "email", "created_at", "updated_at", "changed"))


def read_email_change_events(spark: SparkSession, out_dir: str, run_id: str = "current") -> DataFrame:
    return (spark.read.parquet(os.path.join(out_dir, f"run={run_id}", "kind=outbox"))
            .select("change_id", F.col("event_id").alias("id"), "aggregatetype", "aggregateid", "type", "payload",
                    "created_at"))


def seed_merchant_risk_job(spark: SparkSession, base_dir: str, lookup_dir: str) -> DataFrame:
    """Insert lookup rows for new codes into the newest lookup version; a rerun adds no version."""
    t = Tables(spark, base_dir)
    versions = sorted(int(n.split("=", 1)[1]) for n in fs.child_names(spark, lookup_dir)
                      if n.startswith("version=") and fs.committed(spark, f"{lookup_dir}/{n}"))
    current = (spark.read.schema(TABLES["merchant_risk"]).parquet(f"{lookup_dir}/version={versions[-1]}")
               if versions else t.merchant_risk)
    seeded = L.seed_merchant_risk(current, t.merchant_risk_updates)
    added = seeded.join(current.select("mcc"), "mcc", "left_anti").count()
    if versions and added == 0:
        return current
    n = versions[-1] + 1 if versions else 1
    seeded.write.mode("overwrite").parquet(f"{lookup_dir}/version={n}")
    return spark.read.schema(TABLES["merchant_risk"]).parquet(f"{lookup_dir}/version={n}")


def ingest_transactions_job(spark: SparkSession, base_dir: str, warehouse: str) -> None:
    """Decode the topic once into flagged transactions partitioned by UTC date, plus the quarantine.

    Reports can then read ``read_flagged`` and prune to the dates their
    windows need.  Each run rewrites the partitions it produces.
    """
    t = Tables(spark, base_dir)
    flagged = TX.flagged_transactions(t.txn_messages, t.merchant_risk)
    (flagged.withColumn("txn_date", utc_date("txn_timestamp")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("txn_date")
     .parquet(os.path.join(warehouse, "transactions")))
    TX.rejected_transactions(t.txn_messages).write.mode("overwrite").parquet(os.path.join(warehouse, "rejected"))


def read_flagged(spark: SparkSession, warehouse: str, first_day: dt.date | None = None,
                 last_day: dt.date | None = None) -> DataFrame:
    """Flagged transactions from the ingested table, limited to a date range by partition pruning."""
    df = spark.read.parquet(os.path.join(warehouse, "transactions"))
    if first_day is not None:
        df = df.filter(F.col("txn_date") >= F.lit(first_day))
    if last_day is not None:
        df = df.filter(F.col("txn_date") <= F.lit(last_day))
    return df.drop("txn_date")


def email_changes_applied(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the email change job into a fresh shared folder; returns the updated customer table."""
    return email_change_job(spark, base_dir, work_dir(spark, "email-changes"))


def late_transactions_repaired(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the late repair into a fresh shared folder; returns the repaired online store."""
    return late_repair_job(spark, base_dir, work_dir(spark, "late-repair"))
