"""Table-folder entry points that hold scores and outreach against what customers did later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.config import UTC
from creditpulse.functions.scoring import salary_delay_days
from creditpulse.functions.timecols import utc_date
from creditpulse.operators import outcomes as O
from creditpulse.operators.rolling import daily_feature_panel
from creditpulse.operators.scores import with_scores
from creditpulse.plans.transactions import flagged
from creditpulse.sources.tables import Tables

FIRST_SCORING = dt.datetime(2024, 1, 8, tzinfo=UTC)


def _scored_days(spark: SparkSession, base_dir: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every customer's risk score at the start of each day of a period, with the day as score_date."""
    t = Tables(spark, base_dir)
    panel = daily_feature_panel(flagged(spark, base_dir), t.customers, first_day, last_day)
    return with_scores(panel.join(t.customers.select("customer_id", "expected_salary_day"), "customer_id").withColumn(
        "salary_delay_days", salary_delay_days(F.dayofmonth("snapshot_date"), "expected_salary_day"))).withColumnRenamed(
        "snapshot_date", "score_date")


def score_backtest(spark: SparkSession, base_dir: str, first: dt.datetime = FIRST_SCORING, weeks: int = 13) -> DataFrame:
    """How many customers of each risk tier went bad in the 30 days after each weekly scoring."""
    t = Tables(spark, base_dir)
    dates = [first + dt.timedelta(weeks=k) for k in range(weeks)]
    scored = _scored_days(spark, base_dir, dates[0].date(), dates[-1].date()).where(
        F.date_diff("score_date", F.lit(first.date())) % 7 == 0)
    return O.score_backtest(scored, t.credit_outcomes, dates)


def intervention_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What outreach achieved, per kind of intervention, channel and outcome."""
    t = Tables(spark, base_dir)
    return O.intervention_outcomes(t.interventions, t.credit_outcomes)


def intervention_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether outreach prevents credit trouble: contacted customers against equally risky ones left alone."""
    t = Tables(spark, base_dir)
    contacts = t.interventions.select(utc_date("triggered_at").alias("score_date"))
    first, last = contacts.agg(F.min("score_date"), F.max("score_date")).first()
    scored = _scored_days(spark, base_dir, first or FIRST_SCORING.date(), last or FIRST_SCORING.date())
    return O.intervention_effect(t.interventions, scored.join(contacts.distinct(), "score_date", "left_semi"), t.credit_outcomes)
