"""Write jobs: reruns change nothing, series resume, table and events commit together."""
import datetime as dt
import json
import os
from creditpulse.plans import changes as PC
from creditpulse.plans import features as PF
from creditpulse.plans import jobs as J
from creditpulse.plans import transactions as PT
from creditpulse.operators import rolling as R
from creditpulse.sources.sinks import upsert_hashes
from oracle import spark_rows

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 3, 15, tzinfo=UTC)


def test_nightly_refresh_rerun_changes_nothing(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    first = spark_rows(J.nightly_refresh_job(spark, sf001, wh, AS_OF))
    again = spark_rows(J.nightly_refresh_job(spark, sf001, wh, AS_OF))
    assert first == again == spark_rows(PF.nightly_refresh(spark, sf001, AS_OF))
    history = J.FeatureHistory(spark, os.path.join(wh, "feature_history"))
    assert history.runs() == ["batch-20240315T000000Z"]
    assert history.read().groupBy("customer_id").count().filter("count > 1").count() == 0


def test_daily_series_resumes_from_last_finished_day(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    first = dt.datetime(2024, 3, 12, tzinfo=UTC)
    J.daily_refresh_series_job(spark, sf001, wh, first, dt.datetime(2024, 3, 13, tzinfo=UTC))
    store = J.OnlineStore(spark, os.path.join(wh, "online_store"))
    assert len(store.ends()) == 2
    final = J.daily_refresh_series_job(spark, sf001, wh, first, AS_OF)
    assert len(store.ends()) == 4
    assert len(J.FeatureHistory(spark, os.path.join(wh, "feature_history")).runs()) == 4
    assert spark_rows(final) == spark_rows(PF.daily_refresh_series(spark, sf001, first, AS_OF))


def test_backfill_rerun_replaces_its_range(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    start, end = dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2024, 3, 8, tzinfo=UTC)
    J.backfill_job(spark, sf001, wh, start, end)
    J.backfill_job(spark, sf001, wh, start, end)
    history = J.FeatureHistory(spark, os.path.join(wh, "feature_history"))
    assert history.read().count() == PT.backfill_feature_history(spark, sf001, start, end).count()


def test_unfinished_runs_are_not_read(spark, sf001, tmp_path):
    history = J.FeatureHistory(spark, str(tmp_path / "history"))
    rows = PF._history_with_batch(PF.Tables(spark, sf001), [AS_OF]).limit(10)
    history.append(rows, "done")
    history.append(rows, "broken")
    os.remove(tmp_path / "history" / "run=broken" / "_SUCCESS")
    assert history.read().count() == 10


def test_a_rerun_starts_no_second_intervention(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    days = [AS_OF, AS_OF + dt.timedelta(days=1)]
    expected = sum((spark_rows(PT.interventions_to_trigger(spark, sf001, day)) for day in days), [])
    for day in (*days, AS_OF):
        history = J.trigger_interventions_job(spark, sf001, wh, day)
    rows = history.collect()
    assert len(rows) == len(expected) == len({r.intervention_id for r in rows}) > 0


def test_risk_score_rerun_keeps_one_row_per_customer(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    J.append_risk_scores_job(spark, sf001, wh, AS_OF)
    scores = J.append_risk_scores_job(spark, sf001, wh, AS_OF)
    assert scores.count() == scores.select("customer_id", "score_timestamp").distinct().count() == 500


def test_email_change_job_writes_table_and_events_together(spark, sf001, tmp_path):
    out = str(tmp_path / "app")
    table = J.email_change_job(spark, sf001, out)
    assert spark_rows(table) == spark_rows(PC.apply_email_updates(spark, sf001))
    events = J.read_email_change_events(spark, out)
    expected = PC.outbox_updated(spark, sf001)
    assert events.count() == expected.count() == events.select("id").distinct().count()
    changed = {r.id for r in table.filter("changed").collect()}
    assert {int(r.aggregateid) for r in events.collect()} == changed
    before_table, before_events = spark_rows(table), spark_rows(events)
    J.email_change_job(spark, sf001, out)
    assert spark_rows(J.read_email_change_table(spark, out)) == before_table
    assert spark_rows(J.read_email_change_events(spark, out)) == before_events


def test_seed_lookup_rerun_adds_no_version(spark, sf001, tmp_path):
    lookup = str(tmp_path / "lookup")
    once = spark_rows(J.seed_merchant_risk_job(spark, sf001, lookup))
    twice = spark_rows(J.seed_merchant_risk_job(spark, sf001, lookup))
    assert once == twice == spark_rows(PC.seed_merchant_risk(spark, sf001))
    assert sorted(os.listdir(lookup)) == ["version=1"]


class FileClient:
    """A stand-in key-value client that appends each hash to a file of its own."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"part-{os.getpid()}-{id(self)}.jsonl")

    def hset(self, key, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"key": key, "fields": mapping}) + "\n")


def test_hash_export_writes_one_hash_per_key(spark, sf001, tmp_path):
    folder = str(tmp_path / "kv")
    os.makedirs(folder)
    hashes = PT.online_feature_hashes(spark, sf001, AS_OF)
    upsert_hashes(hashes, lambda: FileClient(folder))
    written = [json.loads(line) for name in os.listdir(folder) for line in open(os.path.join(folder, name))]
    assert len(written) == len({w["key"] for w in written}) == hashes.count()
    sample = written[0]["fields"]
    assert set(sample) == {"customer_id", "timestamp_ms", "discretionary_spend_7d", "atm_withdrawals_count_7d",
                           "lending_app_txn_count_7d", "weighted_lending_risk_7d", "failed_autodebits_count_7d",
                           "total_txn_count_7d", "avg_txn_amount_7d"}
    assert sample["avg_txn_amount_7d"].split(".")[1].__len__() == 2


def test_direct_latest_vector_equals_full_series(spark, sf001):
    f = PT.flagged(spark, sf001).cache()
    for as_of in (dt.datetime(2024, 1, 3, tzinfo=UTC), dt.datetime(2024, 2, 20, 13, tzinfo=UTC), AS_OF,
                  dt.datetime(2024, 6, 1, tzinfo=UTC)):
        direct = R.latest_features_at(f, as_of)
        series = R.latest_features(R.rolling_features(f), R.expiry_features(f), as_of)
        assert spark_rows(direct) == spark_rows(series), as_of
    f.unpersist()


def test_ingested_table_serves_the_same_features_with_pruning(spark, sf001, tmp_path):
    from plan_text import formatted_plan
    wh = str(tmp_path / "wh")
    J.ingest_transactions_job(spark, sf001, wh)
    flagged = J.read_flagged(spark, wh)
    assert spark_rows(R.rolling_features(flagged)) == spark_rows(PT.rolling_features(spark, sf001))
    week = J.read_flagged(spark, wh, dt.date(2024, 3, 7), dt.date(2024, 3, 15))
    from creditpulse.sources.tables import Tables
    snap = R.feature_snapshot(week, Tables(spark, sf001).customers, AS_OF)
    assert spark_rows(snap) == spark_rows(PT.feature_snapshot(spark, sf001, AS_OF))
    assert "PartitionFilters: [isnotnull(txn_date" in formatted_plan(snap)
    J.ingest_transactions_job(spark, sf001, wh)
    assert J.read_flagged(spark, wh).count() == PT.parse_transactions(spark, sf001).count()
