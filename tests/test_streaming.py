"""Streaming jobs converge to the batch definitions, across micro-batches and a stop and resume."""

import datetime as dt
import json
import os
import shutil

from pyspark.sql import functions as F

from creditpulse.config import DAY_MS
from creditpulse.operators import rolling as R
from creditpulse.operators.scores import with_scores
from creditpulse.plans import changes as PC
from creditpulse.plans import checks as PK
from creditpulse.plans import transactions as PT
from creditpulse.functions import scoring as S
from creditpulse.schemas import TABLES
from creditpulse.sources.tables import Tables
from creditpulse.streaming import common
from creditpulse.streaming import jobs as SJ
from creditpulse.streaming.common import BatchSink, folder_stream, rows_dropped_by_watermark
from oracle import spark_rows
from replay import write_chunks

MSG_ORDER = ["msg_timestamp", "msg_partition", "msg_offset"]


def _replay(base, name, folder, n, order, first, last):
    write_chunks(os.path.join(base, f"{name}.parquet"), folder, n, order, first, last)


def test_enriched_stream_equals_batch_across_restart(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    lookup = Tables(spark, base).merchant_risk
    _replay(base, "txn_messages", src, 6, MSG_ORDER, 0, 3)
    SJ.enriched_transactions(folder_stream(spark, src, "txn_messages", 1), lookup, out)
    SJ.compact_enriched(spark, out)
    _replay(base, "txn_messages", src, 6, MSG_ORDER, 3, 6)
    SJ.enriched_transactions(folder_stream(spark, src, "txn_messages", 1), lookup, out)
    assert spark_rows(SJ.read_enriched(spark, out)) == spark_rows(PT.enrich_merchant_risk(spark, base))
    SJ.compact_enriched(spark, out)
    assert spark_rows(SJ.read_enriched(spark, out)) == spark_rows(PT.enrich_merchant_risk(spark, base))
    assert spark_rows(SJ.read_rejected(spark, out)) == spark_rows(PT.rejected_transactions(spark, base))


def test_feature_stream_converges_to_batch(spark, sf001, tmp_path):
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    t = Tables(spark, sf001)
    _replay(sf001, "txn_messages", src, 8, MSG_ORDER, 0, 4)
    spec = SJ.FeatureStreamSpec(watermark_delay=SJ.REPLAY_WATERMARK_DELAY)
    q1 = SJ.feature_engineering(folder_stream(spark, src, "txn_messages", 1), t.merchant_risk, t.customers, out, spec)
    _replay(sf001, "txn_messages", src, 8, MSG_ORDER, 4, 8)
    q2 = SJ.feature_engineering(folder_stream(spark, src, "txn_messages", 1), t.merchant_risk, t.customers, out, spec)
    assert rows_dropped_by_watermark(q1) + rows_dropped_by_watermark(q2) + SJ.late_row_count(spark, out) == 0

    flagged = PT.flagged(spark, sf001).cache()
    assert spark_rows(SJ.read_event_vectors(spark, out)) == spark_rows(R.rolling_features(flagged))

    final_wm = flagged.agg(F.max("timestamp_ms")).first()[0] - 4 * DAY_MS
    expiry = R.expiry_features(flagged).filter(F.col("timestamp_ms") <= final_wm)
    assert spark_rows(SJ.read_expiry_vectors(spark, out)) == spark_rows(expiry)

    as_of = dt.datetime.fromtimestamp(final_wm / 1000, dt.timezone.utc)
    latest = R.latest_features(R.rolling_features(flagged), R.expiry_features(flagged), as_of)
    assert spark_rows(SJ.read_store(spark, out)) == spark_rows(latest)
    assert spark_rows(SJ.store_hashes(spark, out)) == spark_rows(R.online_feature_hashes(latest))

    day = F.dayofmonth(F.timestamp_millis("timestamp_ms"))
    expected = with_scores(latest.join(t.customers.select("customer_id", "expected_salary_day"), "customer_id", "left")
                           .withColumn("salary_delay_days", S.salary_delay_days(day, "expected_salary_day")))
    expected = expected.select("customer_id", F.timestamp_millis("timestamp_ms").alias("scored_at"),
                               "risk_probability", "credit_score", "risk_tier")
    assert spark_rows(SJ.read_scores(spark, out)) == spark_rows(expected)
    flagged.unpersist()


def test_each_micro_batch_publishes_new_and_corrected_balances(spark, tmp_path):
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    accounts = spark.createDataFrame([("a", "c", "savings", 100), ("b", "c", "savings", 0)],
                                     "account_id string, customer_id string, account_type string, balance int").withColumn(
        "balance", F.col("balance").cast("decimal(15,2)"))
    start, day = 1_704_067_200, 86_400

    def send(number, *transactions):  # transactions made up for this test
        rows = []
        for offset, (txn_id, account, amount, second) in enumerate(transactions):
            value = {"txn_id": txn_id, "customer_id": "c", "account_id": account, "amount": amount, "direction": "credit",
                     "status": "success", "txn_timestamp": start + second}
            rows.append((0, 10 * number + offset, "c", json.dumps(value), dt.datetime.fromtimestamp(start + number)))
        spark.createDataFrame(rows, TABLES["txn_messages"]).coalesce(1).write.mode("append").parquet(src)
        SJ.account_balances(folder_stream(spark, src, "txn_messages"), accounts, out)
        batch = BatchSink(spark, f"{out}/messages").read().filter(F.col("batch") == number)
        return {r.txn_id: r.balance for r in batch.select(
            "txn_id", F.get_json_object("value", "$.balance").cast("double").alias("balance")).collect()}

    assert send(0, ("t1", "a", 1, 0), ("t3", "a", 4, 2 * day), ("u", "b", 7, 0)) == {"t1": 101, "t3": 105, "u": 7}
    assert send(1, ("t4", "a", 8, 2 * day + 1), ("t1", "a", 1, 0)) == {"t4": 113}
    assert send(2, ("t2", "a", 2, day)) == {"t2": 103, "t3": 107, "t4": 115}
    assert send(3, ("t2", "a", 2, day)) == {}
    assert {r.account_id: r.balance for r in SJ.read_account_state(spark, out, accounts).collect()} == {"a": 115, "b": 7}


def test_balance_stream_counts_a_topic_sent_twice_once_without_stream_state(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "SNAPSHOT_EVERY", 2)
    base = os.path.join(data_root, "sf0.001")
    accounts = Tables(spark, base).accounts
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    _replay(base, "txn_messages", src, 1, MSG_ORDER, 0, 1)
    SJ.account_balances(folder_stream(spark, src, "txn_messages"), accounts, out)
    once = spark_rows(SJ.read_account_state(spark, out, accounts))
    for copy in ("again", "later"):
        shutil.copy(f"{src}/part-00000.parquet", f"{src}/{copy}.parquet")
        SJ.account_balances(folder_stream(spark, src, "txn_messages"), accounts, out)
    assert spark_rows(SJ.read_account_state(spark, out, accounts)) == once
    assert BatchSink(spark, f"{out}/messages").read().filter("batch > 0").count() == 0
    assert not os.path.exists(f"{out}/checkpoint/state")


def test_tier_alerts_follow_the_vectors_across_restart_and_are_withdrawn_when_wrong(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "SNAPSHOT_EVERY", 2)
    base = os.path.join(data_root, "sf0.001")
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    t = Tables(spark, base)
    spec = SJ.FeatureStreamSpec(watermark_delay=SJ.REPLAY_WATERMARK_DELAY, alerts=True)
    for first, last in ((0, 3), (3, 5)):
        _replay(base, "txn_messages", src, 5, MSG_ORDER, first, last)
        SJ.feature_engineering(folder_stream(spark, src, "txn_messages", 1), t.merchant_risk, t.customers, out, spec)

    days = {r.customer_id: r.expected_salary_day for r in t.customers.collect()}
    vectors = {(r.customer_id, r.timestamp_ms): r for rows in (SJ.read_event_vectors(spark, out), SJ.read_expiry_vectors(spark, out))
               for r in rows.collect()}
    tiers, expected = {}, []
    for (customer, ms), v in sorted(vectors.items(), key=lambda item: item[0]):
        at = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
        p = (0.10 + float(v.weighted_lending_risk_7d) * 0.15 + v.atm_withdrawals_count_7d * 0.02
             + v.failed_autodebits_count_7d * 0.20 + max(at.day - (days.get(customer) or 31), 0) * 0.05)
        p = min(max(p, 0.0), 1.0)
        tier = "critical" if p >= 0.70 else "watch" if p >= 0.50 else "stable"
        if tier != tiers.get(customer, "stable"):
            expected.append((customer, ms, tiers.get(customer, "stable"), tier, round(p, 9)))
        tiers[customer] = tier
    got = SJ.read_alerts(spark, out).withColumn("changed_at", F.unix_millis("changed_at")).collect()
    assert sorted((*r[:4], round(r.risk_probability, 9)) for r in got) == sorted(expected)
    log = BatchSink(spark, f"{out}/alerts").read()
    assert log.filter("withdrawn").count() > 0
    assert log.count() == log.distinct().count()


def test_an_event_at_the_watermark_sends_settled_vectors_again(spark, sf001, tmp_path):
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    t = Tables(spark, sf001)
    start = 1_704_067_200
    spec = SJ.FeatureStreamSpec(watermark_delay=dt.timedelta(0), window_ms=5000)

    def send(number, *transactions):
        rows = []
        for offset, (txn_id, second) in enumerate(transactions):  # transactions made up for this test
            value = {"txn_id": txn_id, "customer_id": "c", "amount": 1, "txn_timestamp": start + second}
            rows.append((0, 10 * number + offset, "c", json.dumps(value), dt.datetime.fromtimestamp(start + number)))
        spark.createDataFrame(rows, TABLES["txn_messages"]).coalesce(1).write.mode("append").parquet(src)
        SJ.feature_engineering(folder_stream(spark, src, "txn_messages"), t.merchant_risk, t.customers, out, spec)
        store = SJ.read_store(spark, out).collect()
        return [r.total_txn_count_7d for r in store], [r.total_txn_count_7d for r in SJ.read_expiry_vectors(spark, out).collect()]

    assert send(0, ("old", 0), ("a", 5)) == ([1], [1])
    assert send(1, ("b", 5), ("a", 5)) == ([2], [2])
    assert send(2, ("late", 4), ("old", 0)) == ([2], [2])
    assert [r.txn_id for r in SJ.read_late(spark, out).collect()] == ["late"]


def test_a_micro_batch_works_on_the_customers_it_touches(spark, sf001, tmp_path):
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    t = Tables(spark, sf001)
    spec = SJ.FeatureStreamSpec(watermark_delay=dt.timedelta(seconds=2), window_ms=20_000)
    start, seconds = 1_704_067_200, [0, 1, 2, 3, 4, 5, 6, 30]
    for number, second in enumerate(seconds):  # one transaction per file and customer, made up for this test
        value = {"txn_id": f"t{number}", "customer_id": f"c{number}", "amount": 1, "txn_timestamp": start + second}
        rows = [(0, number, None, json.dumps(value), dt.datetime.fromtimestamp(start + second))]
        spark.createDataFrame(rows, TABLES["txn_messages"]).coalesce(1).write.mode("append").parquet(src)
        SJ.feature_engineering(folder_stream(spark, src, "txn_messages"), t.merchant_risk, t.customers, out, spec)
    written = {}
    for row in BatchSink(spark, f"{out}/vectors").read().select("batch", "customer_id").distinct().collect():
        written.setdefault(row.batch, set()).add(row.customer_id)
    # Each batch has its own customer and those whose transaction the watermark, two seconds behind, passes or stands at.
    assert written[6] == {"c6", "c4", "c3"}
    # The last one moves the watermark to 28: transactions 4 to 6 are passed, and those up to 8 leave the window.
    assert written[7] == {f"c{k}" for k in range(8)}
    store = {r.customer_id: r.total_txn_count_7d for r in SJ.read_store(spark, out).collect()}
    assert store == {f"c{k}": 0 for k in range(7)}


def test_cdc_stream_equals_batch_across_restart(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "SNAPSHOT_EVERY", 3)
    src, out = str(tmp_path / "log"), str(tmp_path / "out")
    _replay(sf001, "cdc_messages", src, 4, MSG_ORDER, 0, 2)
    SJ.cdc_current_state(folder_stream(spark, src, "cdc_messages", 1), out)
    _replay(sf001, "cdc_messages", src, 4, MSG_ORDER, 2, 4)
    SJ.cdc_current_state(folder_stream(spark, src, "cdc_messages", 1), out)
    assert spark_rows(SJ.read_cdc_state(spark, out)) == spark_rows(PC.cdc_current_state(spark, sf001))
    changes = BatchSink(spark, f"{out}/changes")
    assert (changes.newest_snapshot(), len(changes.batches(2))) == (2, 1)


def test_created_windows_stream_emits_closed_windows(spark, tmp_path):
    src, out = str(tmp_path / "log"), str(tmp_path / "out")
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def record(lsn, op, second):
        image = {"id": lsn, "created_at": (start + dt.timedelta(seconds=second)).isoformat()}
        sides = {"before": image if op == "d" else None, "after": None if op == "d" else image}
        return 0, lsn, None, json.dumps(sides | {"op": op, "source": {"lsn": lsn}}), start

    records = [record(1, "c", 1), record(2, "c", 29), record(2, "c", 29), record(3, "c", 31), record(4, "c", 40),
               record(5, "d", 40), record(6, "c", 61), record(7, "d", 61), record(8, "c", 300)]
    spark.createDataFrame(records, TABLES["cdc_messages"]).coalesce(1).write.parquet(src)
    SJ.customers_created_30s(folder_stream(spark, src, "cdc_messages"), out)
    rows = SJ.read_created_windows(spark, out).selectExpr(
        "unix_seconds(window_start)", "unix_seconds(window_end)", "customers_created").collect()
    zero = int(start.timestamp())
    assert sorted((a - zero, b - zero, n) for a, b, n in rows) == [(0, 30, 2), (30, 60, 1)]


def test_minute_counts_stream_equals_batch(spark, sf001, tmp_path):
    src, out = str(tmp_path / "signups"), str(tmp_path / "out")
    _replay(sf001, "app_customers", src, 3, ["id"], 0, 3)
    SJ.customers_per_minute(folder_stream(spark, src, "app_customers", 1), out, "created_at")
    assert spark_rows(SJ.read_minutes(spark, out)) == spark_rows(PC.customers_per_minute(spark, sf001))


def test_word_count_stream_counts_each_file_once(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "SNAPSHOT_EVERY", 2)
    base = os.path.join(data_root, "sf0.001")
    src, out = str(tmp_path / "docs"), str(tmp_path / "out")
    _replay(base, "documents", src, 3, ["doc_id"], 0, 2)
    SJ.word_count(folder_stream(spark, src, "documents", 1), out)
    SJ.word_count(folder_stream(spark, src, "documents", 1), out)
    _replay(base, "documents", src, 3, ["doc_id"], 2, 3)
    SJ.word_count(folder_stream(spark, src, "documents", 1), out)
    assert spark_rows(SJ.read_word_totals(spark, out)) == spark_rows(PK.word_count(spark, base))


def test_outbox_relay_writes_each_event_once(spark, sf001, tmp_path):
    src, out = str(tmp_path / "outbox"), str(tmp_path / "out")
    _replay(sf001, "outbox", src, 3, ["id"], 0, 3)
    SJ.route_outbox(folder_stream(spark, src, "outbox", 1), out)
    SJ.route_outbox(folder_stream(spark, src, "outbox", 1), out)
    routed = SJ.read_routed(spark, out)
    assert spark_rows(routed) == spark_rows(PC.route_outbox(spark, sf001))
    topics = [n for b in os.listdir(os.path.join(out, "topics")) if b.startswith("batch=")
              for n in os.listdir(os.path.join(out, "topics", b)) if n.startswith("topic=")]
    assert "topic=outbox.event.Customer" in topics


def test_short_watermark_drops_and_counts_late_rows(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    t = Tables(spark, base)
    _replay(base, "txn_messages", src, 4, MSG_ORDER, 0, 4)
    q = SJ.feature_engineering(folder_stream(spark, src, "txn_messages", 1), t.merchant_risk, t.customers, out)
    dropped = SJ.late_row_count(spark, out) + rows_dropped_by_watermark(q)
    kept = SJ.read_event_vectors(spark, out).count()
    assert dropped > 0
    assert kept + dropped == PT.parse_transactions(spark, base).count()
    # The repair adds the missing vectors, corrects those of later transactions, and then has nothing left to do.
    whole = R.rolling_features(PT.flagged(spark, base))
    wrong = whole.exceptAll(SJ.read_event_vectors(spark, out).select(*whole.columns)).count()
    assert SJ.repair_late_vectors(spark, out) == wrong >= dropped
    assert spark_rows(SJ.read_event_vectors(spark, out)) == spark_rows(whole)
    assert SJ.repair_late_vectors(spark, out) == 0


def test_feature_stream_ignores_arrival_order_within_the_watermark(spark, data_root, tmp_path):
    from creditpulse.operators import transactions as TX
    from replay import write_frame_chunks
    base = os.path.join(data_root, "sf0.001")
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    t = Tables(spark, base)
    decoded = TX.decode_messages(t.txn_messages)
    block = F.floor(F.unix_millis(F.coalesce("txn_timestamp", "msg_timestamp")) / F.lit(2 * DAY_MS))
    # Shuffled inside two-day blocks of event time: arrival disorder stays under the 4-day delay.
    shuffled = (decoded.withColumn("_block", block).withColumn("_mix", F.xxhash64("msg_offset", "msg_partition"))
                .orderBy("_block", "_mix").select("msg_partition", "msg_offset", F.lit(None).cast("string")
                                                   .alias("msg_key"), "msg_value", "msg_timestamp"))
    pdf = shuffled.toPandas()
    spec = SJ.FeatureStreamSpec(watermark_delay=SJ.REPLAY_WATERMARK_DELAY)
    topic = os.path.join(base, "txn_messages.parquet")
    write_frame_chunks(pdf, topic, src, 6, 0, 3)
    SJ.feature_engineering(folder_stream(spark, src, "txn_messages", 1), t.merchant_risk, t.customers, out, spec)
    write_frame_chunks(pdf, topic, src, 6, 3, 6)
    SJ.feature_engineering(folder_stream(spark, src, "txn_messages", 1), t.merchant_risk, t.customers, out, spec)
    assert SJ.late_row_count(spark, out) == 0
    assert spark_rows(SJ.read_event_vectors(spark, out)) == spark_rows(PT.rolling_features(spark, base))


def test_enriched_stream_keeps_the_raw_text_of_rejected_records_only(spark, data_root, tmp_path, monkeypatch):
    kept, reusable = [], SJ.reusable
    monkeypatch.setattr(SJ, "reusable", lambda df: kept.append(reusable(df)) or kept[-1])
    base = os.path.join(data_root, "sf0.001")
    SJ.enriched_transactions(common.table_stream(spark, base, "txn_messages"), Tables(spark, base).merchant_risk, str(tmp_path))
    assert kept[0].filter("reason IS NULL").count() > 0 and kept[0].filter("reason IS NULL AND msg_value IS NOT NULL").count() == 0
    assert SJ.read_rejected(spark, str(tmp_path)).filter("raw IS NOT NULL").count() > 0
