"""Structured Streaming jobs.  Each job reuses the batch column expressions.

- ``enriched_transactions``: topic -> parsed, enriched rows and a quarantine.
- ``feature_engineering``: topic -> kept 7-day window -> event and expiry
  vectors, the online store of settled vectors, and scores.
- ``account_balances``: running balances per account and balance messages.
- ``cdc_current_state``, ``customers_created_30s``, ``customers_per_minute``,
  ``word_count``, ``route_outbox``: the side jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.config import DAY_MS, WINDOW_MS, RollingSpec
from creditpulse.functions import scoring as S
from creditpulse.functions.text import tokens
from creditpulse.functions.timecols import utc_date_of_millis
from creditpulse.operators import app as A
from creditpulse.operators import balances as B
from creditpulse.operators import cdc as C
from creditpulse.operators import rolling as R
from creditpulse.operators import transactions as TX
from creditpulse.operators.common import reusable
from creditpulse.schemas import FEATURE_VECTOR_COLUMNS, MONEY, TRANSACTION_COLUMNS
from creditpulse.sources import fs
from creditpulse.streaming.alerts import publish_alerts, standing_alerts
from creditpulse.streaming.common import BatchSink, keep_newest, newest_per_key, run_available


def load_lookup(merchant_risk: DataFrame) -> DataFrame:
    """The merchant lookup, read once when the job starts; a lookup that cannot be read fails the job."""
    lookup = merchant_risk.select("mcc", "category_name", "risk_score", "risk_category").cache()
    lookup.count()
    return lookup


# ---------------------------------------------------------------- enriched transactions

def enriched_transactions(messages: DataFrame, merchant_risk: DataFrame, out_dir: str):
    """Stream the topic into an enriched-rows sink and a rejects sink; returns the finished query.

    Each micro-batch is decoded once and stored, without the raw text of
    accepted records, then split: accepted rows are reduced
    to the first delivery per txn_id within the batch and enriched; later
    copies in later batches are resolved when the sink is read.
    """
    lookup = load_lookup(merchant_risk)
    spark = messages.sparkSession
    accepted_sink, rejected_sink = BatchSink(spark, f"{out_dir}/accepted"), BatchSink(spark, f"{out_dir}/rejected")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = reusable(TX.decode_messages(batch).withColumn(
            "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))))
        firsts = TX.dedupe_first_delivery(decoded.filter(F.col("reason").isNull())
                                          .select(*TRANSACTION_COLUMNS, *TX.MESSAGE_ORDER))
        enriched = TX.enrich_merchant_risk(firsts, lookup)
        accepted_sink.write(enriched, batch_id)
        rejected_sink.write(decoded.filter(F.col("reason").isNotNull()).select(
            "msg_partition", "msg_offset", "msg_timestamp", "reason", F.col("msg_value").alias("raw")), batch_id)

    return run_available(messages.writeStream.foreachBatch(each_batch), f"{out_dir}/checkpoint")


def _first_delivery(rows: DataFrame) -> DataFrame:
    """One row per txn_id, the earliest by message position, in the sink's columns."""
    cols = [c for c in rows.columns if c not in ("txn_id", "batch")]
    first = F.min_by(F.struct(*cols), F.struct(*TX.MESSAGE_ORDER))
    return rows.groupBy("txn_id").agg(first.alias("_f")).select("txn_id", *[F.col(f"_f.{c}").alias(c) for c in cols])


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    """The enriched sink: one row per txn_id, the earliest delivery across all batches."""
    return _first_delivery(BatchSink(spark, f"{out_dir}/accepted").read()).select(*TX.ENRICHED_COLUMNS)


def compact_enriched(spark: SparkSession, out_dir: str) -> None:
    """Fold the enriched sink's batches into one snapshot of first deliveries."""
    BatchSink(spark, f"{out_dir}/accepted").compact(_first_delivery)


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = BatchSink(spark, f"{out_dir}/rejected").read()
    return rows.dropDuplicates(["msg_partition", "msg_offset"]).select(
        "msg_partition", "msg_offset", "msg_timestamp", "reason", "raw")


# ---------------------------------------------------------------- feature engineering

@dataclass(frozen=True)
class FeatureStreamSpec:
    """Watermark delay on txn_timestamp and the feature window.

    The live job runs with a 60-second delay; a replay of a topic whose
    records arrive up to days late needs a delay at least that long, or the
    late rows are set aside (and counted) and left to the batch backfill.
    """

    watermark_delay: dt.timedelta = dt.timedelta(seconds=60)
    window_ms: int = WINDOW_MS
    # Also publish an alert whenever a customer's risk tier changes.
    alerts: bool = False


# Delay for replaying the stored topic, whose records arrive at most about three days late.
REPLAY_WATERMARK_DELAY = dt.timedelta(days=4)

WINDOW_ROW_COLUMNS = ("customer_id", "txn_id", "timestamp_ms", "discretionary", "atm", "lending", "failed_autodebit",
                      "amount", "merchant_risk_score")
WINDOW_ROW_SCHEMA = ("customer_id string, txn_id string, timestamp_ms long, discretionary boolean, atm boolean, lending boolean, "
                     "failed_autodebit boolean, amount decimal(15,2), merchant_risk_score decimal(3,2), late boolean, bucket int")
CUSTOMER_BUCKETS = 32


def _buckets(rows: DataFrame) -> list[int]:
    """The customer buckets that occur in the rows."""
    return [r.bucket for r in rows.select("bucket").distinct().collect()]


def _watermark(progress: dict[int, int], delay: dt.timedelta) -> int:
    """The newest event time seen less the delay, in epoch ms; the epoch before any event."""
    return max(max(progress.values(), default=0) - delay // dt.timedelta(milliseconds=1), 0)


def feature_engineering(messages: DataFrame, merchant_risk: DataFrame, customers: DataFrame, out_dir: str,
                        spec: FeatureStreamSpec = FeatureStreamSpec()):
    """The main streaming job: topic -> 7-day vectors, online store and scores.

    Accepted transactions are kept as Parquet, one folder per micro-batch and
    bucket of customers.  A micro-batch computes the vectors of the customers it
    touches with the batch operators: those with new transactions, and those for
    whom the watermark passes a transaction or its end in the window.  It reads
    only their buckets.  A busy customer is split by time and never held in one task.

    - ``vectors``: of the touched customers' transactions since the watermark, and as
      transactions leave the window, once the watermark reaches that time
    - ``store`` and ``scores``: the newest vector the watermark has passed, per customer
    - ``alerts``, if the spec asks for them: changes of risk tier, see ``streaming.alerts``

    A transaction exactly at the watermark is accepted, so vectors of that
    time are sent again; readers keep the latest.  ``progress`` holds the
    newest event time of every micro-batch still in the window.
    """
    spark = messages.sparkSession
    lookup = load_lookup(merchant_risk)
    sinks = {k: BatchSink(spark, f"{out_dir}/{k}")
             for k in ("transactions", "vectors", "store", "scores", "progress", "alerts", "tiers")}
    salary_days = customers.select("customer_id", "expected_salary_day")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        progress = dict(sinks["progress"].read_batches([batch_id - 1]).collect()) if batch_id else {}
        before = _watermark(progress, spec.watermark_delay)
        accepted = TX.decode_messages(batch).filter(F.col("reason").isNull())
        firsts = TX.dedupe_first_delivery(accepted.select(*TRANSACTION_COLUMNS, *TX.MESSAGE_ORDER))
        new = TX.add_flags(TX.enrich_merchant_risk(firsts, lookup)).select(
            *WINDOW_ROW_COLUMNS, F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("int").alias("bucket"))
        if progress:
            new = new.persist()

        def kept(batches, buckets: list[int]) -> DataFrame:
            rows = sinks["transactions"].read_batches(batches, WINDOW_ROW_SCHEMA)
            return rows.filter(~F.col("late") & F.col("bucket").isin(buckets))

        unseen = new.join(kept(progress, _buckets(new)), "txn_id", "left_anti") if progress else new
        sinks["transactions"].write(unseen.withColumn("late", F.col("timestamp_ms") < F.lit(before)).hint("rebalance", "bucket"),
                                    batch_id, partition_by="bucket")
        new.unpersist()

        every = list(range(CUSTOMER_BUCKETS))
        added = kept([batch_id], every)
        newest = added.agg(F.max("timestamp_ms")).first()[0]
        if newest is not None:
            progress[batch_id] = newest
        now = _watermark(progress, spec.watermark_delay)
        passed = F.col("timestamp_ms").between(before, now) | F.col("timestamp_ms").between(before - spec.window_ms, now - spec.window_ms)
        older = progress.keys() - {batch_id}
        reaching = added
        if older:  # otherwise every customer with kept transactions is touched
            held = {*older, batch_id}
            touched = added.unionByName(kept(held, every).filter(passed)).select("customer_id", "bucket").distinct().persist()
            reaching = kept(held, _buckets(touched)).join(touched.select("customer_id"), "customer_id", "left_semi")
        vectors = R.vectors_between(reaching.filter(F.col("timestamp_ms") >= F.lit(before - spec.window_ms)), before, now,
                                    RollingSpec(window_ms=spec.window_ms))
        sinks["vectors"].write(vectors, batch_id)
        if older:
            touched.unpersist()
        newest_settled = F.max_by(F.struct("timestamp_ms", *FEATURE_VECTOR_COLUMNS), F.struct("timestamp_ms", "expiry"))
        settled = sinks["vectors"].read_batches([batch_id]).filter(F.col("timestamp_ms") <= F.lit(now))
        sinks["store"].write(settled.groupBy("customer_id").agg(newest_settled.alias("v")).select("customer_id", "v.*"),
                             batch_id)
        sinks["scores"].write(score_vectors(sinks["store"].read_batches([batch_id]), salary_days), batch_id)
        for kind in ("store", "scores"):
            sinks[kind].fold(batch_id, keep_newest(["customer_id"], ["timestamp_ms"]))
        if spec.alerts:
            at_once = F.max_by(F.struct(*FEATURE_VECTOR_COLUMNS), "expiry").alias("v")
            in_time = sinks["vectors"].read_batches([batch_id]).groupBy("customer_id", "timestamp_ms").agg(at_once)
            publish_alerts(score_vectors(in_time.select("customer_id", "timestamp_ms", "v.*"), salary_days),
                           sinks["alerts"], sinks["tiers"], batch_id, now)
        in_window = [(k, t) for k, t in progress.items() if t >= now - spec.window_ms]
        sinks["progress"].write(spark.createDataFrame(in_window, "batch_id long, newest_ms long").coalesce(1), batch_id)

    return run_available(messages.writeStream.foreachBatch(each_batch), f"{out_dir}/checkpoint")


def score_vectors(vectors: DataFrame, salary_days: DataFrame) -> DataFrame:
    """Score vectors with the batch formula; salary delay from the vector's UTC day of month."""
    day = F.dayofmonth(utc_date_of_millis("timestamp_ms"))
    joined = vectors.join(salary_days, "customer_id", "left")
    p = S.risk_probability("weighted_lending_risk_7d", "atm_withdrawals_count_7d", "failed_autodebits_count_7d",
                           S.salary_delay_days(day, "expected_salary_day"))
    return joined.select("customer_id", "timestamp_ms", p.alias("risk_probability")).select(
        "customer_id", "timestamp_ms", F.timestamp_millis("timestamp_ms").alias("scored_at"),
        "risk_probability", S.credit_score("risk_probability").alias("credit_score"),
        S.risk_tier("risk_probability").alias("risk_tier"))


def _newest_vectors(spark: SparkSession, out_dir: str, expiry: bool, keys: list[str]) -> DataFrame:
    """Vectors of one kind, the latest emission per key."""
    rows = BatchSink(spark, f"{out_dir}/vectors").read().filter(F.col("expiry") == expiry)
    return newest_per_key(rows, keys, [])


def read_event_vectors(spark: SparkSession, out_dir: str) -> DataFrame:
    """Event vectors, the latest emission per txn_id; repaired ones take the place of those of the run."""
    columns = ["customer_id", "txn_id", "timestamp_ms", *FEATURE_VECTOR_COLUMNS]
    best, repairs = _newest_vectors(spark, out_dir, False, ["txn_id"]).select(*columns), BatchSink(spark, f"{out_dir}/repairs")
    if not repairs.batches():
        return best
    repaired = repairs.newest(["txn_id"], []).select(*columns)
    return best.join(repaired, "txn_id", "left_anti").select(*columns).unionByName(repaired)


def repair_late_vectors(spark: SparkSession, out_dir: str, spec: FeatureStreamSpec = FeatureStreamSpec()) -> int:
    """Write the event vectors that a finished run lacks or has wrong because it set late transactions aside.

    Only customers with late transactions are computed again, and only vectors
    that differ from the stored ones are written; returns their number.  A
    second repair writes none.
    """
    late = read_late(spark, out_dir).select("customer_id").distinct()
    rows = BatchSink(spark, f"{out_dir}/transactions").read(WINDOW_ROW_SCHEMA).join(late, "customer_id", "left_semi")
    vectors = R.rolling_features(rows.dropDuplicates(["txn_id"]), RollingSpec(window_ms=spec.window_ms))
    stored = read_event_vectors(spark, out_dir)
    changed = vectors.join(stored, stored.columns, "left_anti").persist()
    count = changed.count()
    if count:
        repairs = BatchSink(spark, f"{out_dir}/repairs")
        repairs.write(changed, len(repairs.batches()))
    changed.unpersist()
    return count


def read_expiry_vectors(spark: SparkSession, out_dir: str) -> DataFrame:
    """Expiry vectors, the latest emission per customer and time."""
    best = _newest_vectors(spark, out_dir, True, ["customer_id", "timestamp_ms"])
    return best.select("customer_id", "timestamp_ms", *FEATURE_VECTOR_COLUMNS)


def read_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newest settled vector per customer; an expiry beats an event vector at the same time."""
    best = BatchSink(spark, f"{out_dir}/store").newest(["customer_id"], ["timestamp_ms"])
    return best.select("customer_id", "timestamp_ms", *FEATURE_VECTOR_COLUMNS)


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    best = BatchSink(spark, f"{out_dir}/scores").newest(["customer_id"], ["timestamp_ms"])
    return best.select("customer_id", "scored_at", "risk_probability", "credit_score", "risk_tier")


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Changes of risk tier, without the alerts that late transactions disproved."""
    return standing_alerts(BatchSink(spark, f"{out_dir}/alerts"))


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """Transactions the job set aside as behind the watermark, for the batch backfill.

    A late copy of a transaction that was accepted before is not one of them.
    """
    rows = BatchSink(spark, f"{out_dir}/transactions").read(WINDOW_ROW_SCHEMA)
    accepted = rows.filter(~F.col("late")).select("txn_id")
    return rows.filter("late").join(accepted, "txn_id", "left_anti").dropDuplicates(["txn_id"]).select(
        "customer_id", "txn_id", "timestamp_ms")


def late_row_count(spark: SparkSession, out_dir: str) -> int:
    """Transactions that arrived behind the watermark."""
    return read_late(spark, out_dir).count()


def store_hashes(spark: SparkSession, out_dir: str) -> DataFrame:
    return R.online_feature_hashes(read_store(spark, out_dir))


# ---------------------------------------------------------------- account balances

MOVEMENT_COLUMNS = ("txn_id", "account_id", "txn_timestamp", "amount", "direction", "status")
MOVEMENT_SCHEMA = ("txn_id string, account_id string, txn_timestamp timestamp, amount decimal(15,2), direction string, "
                   "status string, day int, batch long")


def _account_totals(rows: DataFrame) -> DataFrame:
    """Per account: what all transactions moved, and the time of the last."""
    return rows.groupBy("account_id").agg(F.sum("moved").cast("decimal(38,2)").alias("moved"),
                                          F.max("updated_at").alias("updated_at"))


def account_balances(messages: DataFrame, accounts: DataFrame, out_dir: str):
    """Keep each account's balance and publish a balance update message per transaction.

    - ``totals``: what each account's transactions moved, added up over the micro-batches
    - ``messages``: the update messages, keyed by customer; a transaction that
      arrives after later ones of its account makes those be sent again
    - ``movements``: the transactions by day, from which such corrections are computed
    - ``seen``: the ids of all transactions, so a redelivery counts once however late it comes

    A micro-batch reads the movements from its earliest day on, so in a topic
    that is nearly in order it reads the last day only.  The ids are kept as
    Parquet, as executors could not hold those of a long topic in memory as
    stream state; a micro-batch after the first reads them all.  Of copies that
    differ, the earliest of the first micro-batch counts.
    """
    spark = messages.sparkSession
    totals, sent, seen = (BatchSink(spark, f"{out_dir}/{k}") for k in ("totals", "messages", "seen"))
    movements = f"{out_dir}/movements"
    delta = B.signed_settled_amount()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        accepted = TX.decode_messages(batch).filter(F.col("reason").isNull())
        firsts = TX.dedupe_first_delivery(accepted.select(*MOVEMENT_COLUMNS, *TX.MESSAGE_ORDER)).select(*MOVEMENT_COLUMNS).persist()
        unseen = firsts
        if batch_id:
            firsts.count()  # with their size known, a small micro-batch is sent to the earlier ids, which then need no shuffle
            again = seen.read(before=batch_id).select("txn_id").join(firsts.select("txn_id"), "txn_id", "left_semi")
            unseen = firsts.join(again, "txn_id", "left_anti")
        seen.write(unseen.select("txn_id"), batch_id)
        seen.fold(batch_id, lambda ids: ids)

        day = F.floor(F.unix_millis("txn_timestamp") / F.lit(DAY_MS)).cast("int")
        new = unseen.filter(F.col("account_id").isNotNull()).withColumn("day", day)
        new.withColumn("batch", F.lit(batch_id)).hint("rebalance", "day").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(movements)

        changed = new.groupBy("account_id").agg(F.sum(delta).alias("moved"), F.max("txn_timestamp").alias("updated_at"),
                                                F.min("txn_timestamp").alias("since"))
        totals.write(_account_totals(changed), batch_id)
        totals.fold(batch_id, _account_totals)

        first_day = new.agg(F.min("day")).first()[0]
        days = [n for n in fs.child_names(spark, movements)
                if first_day is not None and n.startswith("day=") and int(n.split("=")[1]) >= first_day]
        kept = spark.read.schema(MOVEMENT_SCHEMA).option("basePath", movements).parquet(
            *[f"{movements}/{n}" for n in days]) if days else new
        later = kept.join(changed.select("account_id", "since"), "account_id").filter(
            F.col("txn_timestamp") >= F.col("since")).select(*MOVEMENT_COLUMNS)
        moved_later = later.groupBy("account_id").agg(F.sum(delta).alias("moved_later"))
        opening = accounts.join(_account_totals(totals.read()), "account_id").join(moved_later, "account_id").select(
            "account_id", "customer_id", "account_type",
            (F.col("balance") + F.col("moved") - F.col("moved_later")).alias("balance"))
        sent.write(balance_messages(B.running_balance(later, opening)), batch_id)
        firsts.unpersist()

    return run_available(messages.writeStream.foreachBatch(each_batch), f"{out_dir}/checkpoint")


def balance_messages(updates: DataFrame) -> DataFrame:
    """Running balances as JSON messages for the topic of account updates, keyed by customer."""
    value = F.to_json(F.struct("account_id", "customer_id", "account_type", "balance", "updated_at"),
                      {"ignoreNullFields": "false"})
    return updates.select("txn_id", F.lit("account_updates").alias("topic"), F.col("customer_id").alias("key"),
                          value.alias("value"))


def read_balance_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last message sent per transaction."""
    return BatchSink(spark, f"{out_dir}/messages").newest(["txn_id"], []).select("txn_id", "topic", "key", "value")


def read_account_state(spark: SparkSession, out_dir: str, accounts: DataFrame) -> DataFrame:
    """Per account with transactions: the balance after all of them, and the time of the last."""
    moved = _account_totals(BatchSink(spark, f"{out_dir}/totals").read())
    return accounts.dropDuplicates(["account_id"]).join(moved, "account_id").select(
        "account_id", "customer_id", (F.col("balance") + F.col("moved")).cast(MONEY).alias("balance"),
        moved["updated_at"])


# ---------------------------------------------------------------- change log and app

def cdc_current_state(messages: DataFrame, out_dir: str):
    """Upsert and delete the customer table from the change-log stream (junk skipped).

    The sink keeps the last change per id, deletes included, so that a change
    that arrives after a later one is not applied.
    """
    spark = messages.sparkSession
    sink = BatchSink(spark, f"{out_dir}/changes")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ch = C.changes(batch)
        key = F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id"))
        sink.write(ch.select(key.alias("id"), "lsn", "op", "after").filter(F.col("id").isNotNull()), batch_id)
        sink.fold(batch_id, keep_newest(["id"], ["lsn"]))

    return run_available(messages.writeStream.foreachBatch(each_batch), f"{out_dir}/checkpoint")


def read_cdc_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per id the change with the greatest lsn; deleted ids are absent."""
    last = BatchSink(spark, f"{out_dir}/changes").newest(["id"], ["lsn"])
    return last.filter(F.col("op") != "d").select(
        "id", *[F.col(f"after.{c}").alias(c) for c in ("name", "email", "created_at", "updated_at")])


def customers_created_30s(messages: DataFrame, out_dir: str, delay: str = "5 seconds"):
    """Event-time 30-second net creations with a watermark, emitted in append mode as windows close."""
    spark = messages.sparkSession
    rows = C.signed_rows(C.change_records(messages))
    counted = (rows.filter(F.col("created_at").isNotNull())
               .withWatermark("created_at", delay)
               .dropDuplicatesWithinWatermark(["lsn", "sign"])
               .groupBy(F.window("created_at", "30 seconds").alias("w"))
               .agg(F.sum("sign").cast("bigint").alias("customers_created")))
    out = counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "customers_created")
    sink = BatchSink(spark, f"{out_dir}/windows")
    q = run_available(out.writeStream.outputMode("append").foreachBatch(
        lambda b, i: sink.write(b.filter(F.col("customers_created") != 0), i)), f"{out_dir}/checkpoint")
    return q


def read_created_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchSink(spark, f"{out_dir}/windows").read().drop("batch")


def _running_counts(counts: DataFrame, path: str, newest, checkpoint: str):
    """Write the counts that each micro-batch changed, folded into snapshots by the rule ``newest``."""
    sink = BatchSink(counts.sparkSession, path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch, batch_id)
        sink.fold(batch_id, newest)

    return run_available(counts.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint)


def customers_per_minute(rows: DataFrame, out_dir: str, time_col: str | None = None):
    """Rows per one-minute window of processing time (or of ``time_col``), running totals per batch."""
    stamped = rows.withColumn("_at", F.current_timestamp() if time_col is None else F.col(time_col))
    counts = (stamped.groupBy(F.window("_at", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("customer_count"))
              .select(F.unix_millis("w.start").alias("window_start_ms"), "customer_count"))
    return _running_counts(counts, f"{out_dir}/minutes", keep_newest(["window_start_ms"], ["customer_count"]),
                           f"{out_dir}/checkpoint")


def read_minutes(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchSink(spark, f"{out_dir}/minutes").newest(["window_start_ms"], ["customer_count"])


def word_count(lines: DataFrame, out_dir: str, text_col: str = "text"):
    """Running word totals; each micro-batch writes the totals it changed."""
    counts = lines.select(F.explode(tokens(text_col)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    return _running_counts(counts, f"{out_dir}/totals", keep_newest(["word"], []), f"{out_dir}/checkpoint")


def read_word_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest total per word."""
    return BatchSink(spark, f"{out_dir}/totals").newest(["word"], [])


def route_outbox(outbox: DataFrame, out_dir: str):
    """Relay outbox rows to topic folders; replays rewrite their own batch, readers keep each event once."""
    spark = outbox.sparkSession
    sink = BatchSink(spark, f"{out_dir}/topics")
    return run_available(A.route_outbox(outbox).writeStream.foreachBatch(
        lambda b, i: sink.write(b, i, partition_by="topic")), f"{out_dir}/checkpoint")


def read_routed(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = BatchSink(spark, f"{out_dir}/topics").read()
    return rows.dropDuplicates(["event_id"]).select(*A.ROUTED_COLUMNS)

