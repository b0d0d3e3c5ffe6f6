"""Table-folder entry points for nightly features, the feature store and stored scores."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.config import DEFAULT_AS_OF, UTC, NightlyRules
from creditpulse.operators import drift
from creditpulse.operators import nightly as N
from creditpulse.operators import scores as SC
from creditpulse.operators import store as ST
from creditpulse.operators import transactions as TX
from creditpulse.operators.common import reusable
from creditpulse.sources.tables import Tables

log = logging.getLogger(__name__)
FIRST_PROBE = dt.datetime(2024, 1, 1, tzinfo=UTC)
LAST_PROBE = FIRST_PROBE + dt.timedelta(weeks=12)


def _flagged(t: Tables) -> DataFrame:
    return TX.flagged_transactions(t.txn_messages, t.merchant_risk)


def nightly_batch_features(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The three nightly features of every customer at as_of."""
    t = Tables(spark, base_dir)
    return N.nightly_batch_features(t.customers, _flagged(t), as_of)


def utility_payment_avg_delay(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                              due_day: int = 5) -> DataFrame:
    """Mean monthly delay of the first utility payment after the due day."""
    t = Tables(spark, base_dir)
    return N.utility_payment_avg_delay(t.customers, TX.parse_transactions(t.txn_messages), as_of,
                                       NightlyRules(due_day=due_day))


def discretionary_spend_trend(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """This period's discretionary spend over the previous period's, per customer."""
    t = Tables(spark, base_dir)
    return N.discretionary_spend_trend(t.customers, _flagged(t), as_of)


def materialize_incremental(spark: SparkSession, base_dir: str, end: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A first run of the online store at ``end`` (one TTL back per view)."""
    return ST.materialize(Tables(spark, base_dir).feature_history, end)


def _history_with_batch(t: Tables, days: list[dt.datetime]) -> DataFrame:
    batch = N.nightly_batch_features(t.customers, _flagged(t), days)
    return t.feature_history.unionByName(ST.history_rows_from_batch(batch))


def nightly_refresh(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Batch features at as_of appended to the history, then the store materialized at as_of."""
    t = Tables(spark, base_dir)
    return ST.materialize(_history_with_batch(t, [as_of]), as_of)


def refresh_days(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    n = (last - first).days
    return [first + dt.timedelta(days=i) for i in range(n + 1)]


def daily_refresh_series(spark: SparkSession, base_dir: str,
                         first: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=UTC),
                         last: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The store after nightly refreshes for every day first..last.

    The runs' incremental windows are contiguous from one TTL before the
    first day to the last day, so the final store is the newest row per
    view and customer within the TTL of the last day, over the history plus
    all days' batch rows; those rows come from one multi-day pass.
    """
    t = Tables(spark, base_dir)
    return ST.materialize(_history_with_batch(t, refresh_days(first, last)), last)


def feature_freshness(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers per view with fresh, stale or no features at a time."""
    t = Tables(spark, base_dir)
    return ST.feature_freshness(t.feature_history, t.customers, as_of)


def lookup_online_features(spark: SparkSession, base_dir: str, end: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The seven scoring features of every customer from the online store."""
    t = Tables(spark, base_dir)
    return ST.lookup_online_features(ST.materialize(t.feature_history, end), t.customers)


def point_in_time_features(spark: SparkSession, base_dir: str,
                           first: dt.datetime = FIRST_PROBE, probes: int = 13,
                           step_days: int = 7) -> DataFrame:
    """Training-set rows: per customer and weekly probe, the features known then."""
    t = Tables(spark, base_dir)
    instants = [first + dt.timedelta(days=step_days * k) for k in range(probes)]
    return ST.point_in_time_features(t.feature_history, t.customers, instants)


def score_all_customers(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every customer scored from the online store at as_of, with the seven features used."""
    features = lookup_online_features(spark, base_dir, as_of)
    scored = SC.with_scores(features)
    used = F.struct(*[F.col(c) for c in ST.LOOKUP_COLUMNS if c != "customer_id"])
    return scored.select("customer_id", "risk_probability", "risk_tier", "credit_score", used.alias("features_used"))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week by week, how far each stored feature's values moved from those of the four weeks before."""
    return drift.feature_drift(Tables(spark, base_dir).feature_history)


def append_risk_scores(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       model_version: str = "rule-v1") -> DataFrame:
    """The score-history rows of one scoring run."""
    return SC.risk_score_rows(score_all_customers(spark, base_dir, as_of), as_of, model_version)


def risk_model_training(spark: SparkSession, base_dir: str, as_of: dt.datetime = LAST_PROBE) -> DataFrame:
    """Every customer's learned, explained score at as_of, from a model that knows the credit outcomes up to then."""
    # Imported here so that the other entry points do not load Spark ML.
    from creditpulse.operators.model import learned_scores
    return learned_scores(reusable(point_in_time_features(spark, base_dir)), Tables(spark, base_dir).credit_outcomes, as_of)


def compare_risk_scores(spark: SparkSession, base_dir: str, test_from: dt.datetime = dt.datetime(2024, 3, 11, tzinfo=UTC)
                        ) -> DataFrame:
    """The learned and the rule-based score of each example from test_from on, beside what really happened.

    The areas under both ROC curves are logged.
    """
    from creditpulse.operators.model import compare_scores, roc_areas
    compared = reusable(compare_scores(reusable(point_in_time_features(spark, base_dir)),
                                       Tables(spark, base_dir).credit_outcomes, test_from))
    log.info("area under the ROC curve: %s", roc_areas(compared))
    return compared
