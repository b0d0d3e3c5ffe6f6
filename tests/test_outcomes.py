"""Backtests and outreach results on a few made-up rows."""

import datetime as dt
import json

from creditpulse.operators import cdc as C
from creditpulse.operators import outcomes as O
from creditpulse.sources.tables import Tables
from plan_text import formatted_plan

T0 = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)
US = dt.timedelta(microseconds=1)


def _outcomes(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, occurred_at timestamp")


def test_backtest_counts_each_bad_customer_once_per_date(spark):
    dates = [T0, T0 + 7 * DAY]
    scored = spark.createDataFrame(
        [(c, d.date(), tier, p) for d in dates for c, tier, p in [("a", "critical", .9), ("b", "critical", .7), ("c", "stable", .1)]],
        "customer_id string, score_date date, risk_tier string, risk_probability double")
    bad = _outcomes(spark, [("a", T0), ("a", T0 + 30 * DAY), ("a", T0 + 30 * DAY), ("a", T0 + DAY), ("b", T0 + 30 * DAY + US),
                            ("x", T0 + DAY), (None, T0 + DAY), ("c", None)])
    got = {(r.score_date, r.risk_tier): (r.customers, round(r.avg_risk_probability, 6), r.bad_customers, r.bad_rate)
           for r in O.score_backtest(scored, bad, dates).collect()}
    assert got == {(dates[0].date(), "critical"): (2, .8, 1, .5), (dates[0].date(), "stable"): (1, .1, 0, 0.),
                   (dates[1].date(), "critical"): (2, .8, 2, 1.), (dates[1].date(), "stable"): (1, .1, 0, 0.)}


def test_outreach_results_look_thirty_days_ahead(spark):
    noon = T0 + DAY / 2
    rows = [("a", "0.5", "call", "sms", "paid", noon, noon + DAY), ("a", "0.7", "call", "sms", "paid", noon, None),
            ("b", None, "call", "sms", None, noon, None), ("c", "0.1", None, None, None, noon, None),
            ("d", "0.1", None, None, None, noon, None), (None, "0.1", None, None, None, None, None)]
    sent = spark.createDataFrame(rows, "customer_id string, risk_score_at_trigger string, intervention_type string, "
                                       "channel string, outcome string, triggered_at timestamp, resolved_at timestamp")
    bad = _outcomes(spark, [("a", noon + 30 * DAY), ("a", noon + 3 * DAY), ("b", noon), ("b", noon + 30 * DAY + US),
                            ("c", noon + US), ("d", noon - US), ("d", None)])
    got = {r[:3]: (r.interventions, round(r.share, 4), round(r.avg_risk_at_trigger, 4) if r.avg_risk_at_trigger else None,
                   r.avg_days_to_resolve, r.went_bad_30d) for r in O.intervention_outcomes(sent, bad).collect()}
    assert got == {("call", "sms", "paid"): (2, .6667, .6, 1., 2), ("call", "sms", None): (1, .3333, None, None, 0),
                   (None, None, None): (3, 1., .1, None, 1)}


def test_versions_end_where_the_next_change_begins(spark):
    def record(op, lsn, ms, before=None, after=None):
        image = {"before": before and {"id": before}, "after": after and {"id": after, "name": f"n{lsn}"}}
        return json.dumps(image | {"op": op, "source": {"lsn": lsn, "ts_ms": ms}})

    values = [record("c", 1, 1000, after=7), record("u", 3, 3000, 7, 7), record("u", 2, 2000, 7, 7), record("u", 3, 3000, 7, 7),
              record("c", 4, 4000, after=8), record("d", 5, 5000, before=8), record("r", 6, None, after=9)]
    log = spark.createDataFrame([(0, k, v) for k, v in enumerate(values)], "msg_partition int, msg_offset long, msg_value string")
    rows = C.customer_version_history(log).selectExpr(
        "lsn", "id", "name", "unix_millis(valid_from)", "unix_millis(valid_to)", "is_current").orderBy("lsn").collect()
    assert [tuple(r) for r in rows] == [
        (1, 7, "n1", 1000, 2000, False), (2, 7, "n2", 2000, 3000, False), (3, 7, "n3", 3000, None, True),
        (4, 8, "n4", 4000, 5000, False), (6, 9, "n6", None, None, True)]
    assert {r.id for r in C.cdc_current_state(log).collect()} == {r.id for r in rows if r.is_current}


def test_drift_is_the_greatest_distance_between_two_weeks_distributions(spark):
    from creditpulse.operators.drift import feature_drift
    from creditpulse.schemas import TABLES
    names = TABLES["feature_history"].fieldNames()

    def rows(factor):
        values = [(0, 1), (0, 2), (0, 3), (0, 4), (7, 3), (7, 4), (7, 4), (7, None), (42, 1)]
        found = [{"customer_id": f"c{k}", "feature_timestamp": T0 + day * DAY, "salary_delay_days": v and v * factor,
                  "utility_payment_avg_delay_days": 0} for k, (day, v) in enumerate(values)]
        typed = spark.createDataFrame(found, "customer_id string, feature_timestamp timestamp, salary_delay_days int, "
                                             "utility_payment_avg_delay_days int")
        return spark.createDataFrame([], TABLES["feature_history"]).unionByName(typed, allowMissingColumns=True).select(*names)

    for factor in (1, 10):
        got = feature_drift(rows(factor)).filter("feature = 'salary_delay_days'").orderBy("week_start").collect()
        assert [(r.week_start, r.vectors, r.null_share, r.drift) for r in got] == [
            (T0.date(), 4, 0., None), ((T0 + 7 * DAY).date(), 4, .25, .5), ((T0 + 42 * DAY).date(), 1, 0., None)]
        assert abs(got[1].mean_value - 11 * factor / 3) < 1e-9
    assert feature_drift(rows(1).limit(0)).count() == 0


def test_contacted_customers_are_held_against_those_left_alone(spark):
    scored = spark.createDataFrame([(c, T0.date(), 700 if c != "z" else 300) for c in "abcdz"],
                                   "customer_id string, score_date date, credit_score int")
    contacts = spark.createDataFrame([("a", "call", T0 + DAY / 2), ("z", "call", T0), ("d", None, T0 + 31 * DAY - US), ("x", "call", T0)],
                                     "customer_id string, intervention_type string, triggered_at timestamp")
    bad = _outcomes(spark, [("a", T0 + DAY), ("b", T0 + 31 * DAY - US), ("c", T0 + DAY - US), ("c", T0 + 31 * DAY), ("d", T0 + DAY)])
    got = O.intervention_effect(contacts, scored, bad).collect()
    # z has no peer, x is no customer, d was contacted within the month and so is no peer of a.
    assert [tuple(r) for r in got] == [("call", 2, 1, 1., .5)]


def test_days_around_contacts_and_outcomes_are_not_sent_whole_to_every_task(spark, sf001, monkeypatch):
    t, judged = Tables(spark, sf001), []
    scored = t.customers.selectExpr("customer_id", "DATE'2024-02-01' AS score_date", "500 AS credit_score")
    monkeypatch.setattr(O, "reusable", lambda df: judged.append(df) or df)
    O.intervention_effect(t.interventions, scored, t.credit_outcomes)
    assert "SortMergeJoin" in formatted_plan(judged[0]) and "Broadcast" not in formatted_plan(judged[0])


def test_drift_brings_the_counts_of_a_value_together_before_they_serve_several_weeks(spark, sf001, monkeypatch):
    from creditpulse.operators import drift
    counted, running_sum = [], drift.running_sum
    monkeypatch.setattr(drift, "running_sum", lambda rows, *a: counted.append(rows) or running_sum(rows, *a))
    drift.feature_drift(Tables(spark, sf001).feature_history)
    assert "hashpartitioning(feature" in formatted_plan(counted[0]) and "hashpartitioning(at" not in formatted_plan(counted[0])
    assert counted[0].count() == counted[0].select("at", "value").distinct().count()
