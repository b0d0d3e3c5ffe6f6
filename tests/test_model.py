"""The learned score: what it may know, how well it ranks, explanations that add up."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from creditpulse.config import UTC
from creditpulse.functions.timecols import ts_literal
from creditpulse.operators import model as M
from creditpulse.operators.common import reusable
from creditpulse.plans import features as PF
from creditpulse.sources.tables import Tables

T0 = dt.datetime(2024, 1, 8, tzinfo=UTC)
TEST_FROM = dt.datetime(2024, 3, 11, tzinfo=UTC)
DAY, US = dt.timedelta(days=1), dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def examples(spark, sf001):
    return reusable(PF.point_in_time_features(spark, sf001))


def test_an_example_went_bad_with_any_outcome_in_its_days(spark):
    given = {("a", T0): True, ("a", T0 + 7 * DAY): True, ("b", T0): False, ("c", T0): True, ("d", T0): False, ("e", T0): False}
    bad = [("a", T0), ("a", T0 + 20 * DAY), ("a", T0 + 20 * DAY), ("b", T0), ("b", T0 + 30 * DAY + US), ("c", T0 + 30 * DAY),
           ("d", T0 - US), ("x", T0 + DAY), (None, T0 + DAY)]
    rows = spark.createDataFrame(list(given), "customer_id string, event_timestamp timestamp")
    outcomes = spark.createDataFrame(bad, "customer_id string, occurred_at timestamp")
    found = M.with_outcomes(rows, outcomes, 30).collect()
    assert {(r.customer_id, r.event_timestamp.astimezone(UTC)): r.went_bad for r in found} == given and len(found) == len(given)


def test_later_outcomes_never_reach_the_training(spark, sf001, examples):
    outcomes = Tables(spark, sf001).credit_outcomes
    training = M.training_examples(examples, outcomes, TEST_FROM)
    assert training.agg(F.max("event_timestamp")).first()[0].astimezone(UTC) == dt.datetime(2024, 2, 5, tzinfo=UTC)
    everyone = examples.select("customer_id").distinct()
    late = outcomes.unionByName(everyone.withColumn("occurred_at", ts_literal(TEST_FROM + dt.timedelta(seconds=1))), allowMissingColumns=True)
    assert training.exceptAll(M.training_examples(examples, late, TEST_FROM)).count() == 0
    columns = ["customer_id", "event_timestamp", "learned_probability"]
    before, after = (M.compare_scores(examples, x, TEST_FROM).select(*columns, "went_bad") for x in (outcomes, late))
    joined = before.join(after.toDF(*columns[:2], "again", "bad_now"), columns[:2])
    # All test examples went bad now, and the learned score has not noticed.
    assert joined.where("abs(learned_probability - again) > 1e-9").count() == 0
    assert joined.where("event_timestamp = timestamp_seconds(%d) AND NOT bad_now" % TEST_FROM.timestamp()).count() == 0


def test_learned_score_ranks_unseen_examples_better_than_chance(spark, sf001):
    compared = PF.compare_risk_scores(spark, sf001)
    assert compared.columns == ["customer_id", "event_timestamp", "went_bad", "rule_probability", "learned_probability"]
    rows = compared.collect()
    assert len(rows) == len({r[:2] for r in rows}) == 3 * Tables(spark, sf001).customers.count()
    assert all(0 <= r.learned_probability <= 1 and 0 <= r.rule_probability <= 1 for r in rows)
    areas = M.roc_areas(compared)
    for score, area in areas.items():
        good, bad = ([r[score] for r in rows if r.went_bad == x] for x in (False, True))
        assert area == pytest.approx(sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(good) / len(bad), abs=1e-6)
    assert areas["learned_probability"] > 0.55


def test_scores_every_customer_with_all_factors(spark, sf001):
    rows = PF.risk_model_training(spark, sf001).collect()
    assert len(rows) == 500 == len({r.customer_id for r in rows})
    assert all(0.0 <= r.risk_probability <= 1.0 for r in rows)
    factors = json.loads(rows[0].top_shap_factors)
    assert len(factors) == len(M.MODEL_FEATURES) and {f["feature"] for f in factors} == set(M.MODEL_FEATURES)
    mags = [abs(f["contribution"]) for f in factors]
    assert mags == sorted(mags, reverse=True)


def test_contributions_add_up_to_the_log_odds(spark, sf001, examples):
    model = M.fit(M.training_examples(examples, Tables(spark, sf001).credit_outcomes, TEST_FROM))
    for row in M.explain(model, examples.limit(50)).collect():
        logit = model.stages[-1].intercept + sum(f["contribution"] for f in json.loads(row.top_shap_factors))
        assert row.risk_probability == pytest.approx(1 / (1 + math.exp(-logit)))
