"""Risk scores from features: per customer at a date, and the reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.config import ROLLING, SCORE, RollingSpec, ScoreRules
from creditpulse.functions import scoring as S
from creditpulse.functions.timecols import ts_literal, utc
from creditpulse.operators.app import stable_uuid
from creditpulse.operators.rolling import feature_snapshot
from creditpulse.schemas import FEATURE_VECTOR_COLUMNS


def with_scores(df: DataFrame, rules: ScoreRules = SCORE, risk: str = "weighted_lending_risk_7d",
                atm: str = "atm_withdrawals_count_7d", failed: str = "failed_autodebits_count_7d",
                delay: str = "salary_delay_days") -> DataFrame:
    """Add risk_probability, credit_score and risk_tier from the four scoring features."""
    p = S.risk_probability(risk, atm, failed, delay, rules)
    return (df.withColumn("risk_probability", p)
            .withColumn("credit_score", S.credit_score("risk_probability", rules))
            .withColumn("risk_tier", S.risk_tier("risk_probability", rules)))


def risk_tier_as_of(flagged: DataFrame, customers: DataFrame, as_of: dt.datetime,
                    spec: RollingSpec = ROLLING, rules: ScoreRules = SCORE, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each customer's score at one date, from the 7-day snapshot and the salary calendar."""
    snap = feature_snapshot(flagged, customers, as_of, spec, extra=("expected_salary_day",) + extra)
    delay = S.salary_delay_days(F.lit(utc(as_of).day), "expected_salary_day").alias("salary_delay_days")
    base = snap.select("customer_id", *FEATURE_VECTOR_COLUMNS, delay, *extra)
    return with_scores(base, rules)


RISK_TIER_COLUMNS = ("customer_id", "weighted_lending_risk_7d", "atm_withdrawals_count_7d",
                     "failed_autodebits_count_7d", "salary_delay_days", "risk_probability", "credit_score",
                     "risk_tier")


def tier_counts_by_region(tiers: DataFrame) -> DataFrame:
    """Customers and mean probability per (region, tier); NULL region is its own group."""
    return tiers.groupBy("region", "risk_tier").agg(F.count(F.lit(1)).alias("customers"),
                                                    F.avg("risk_probability").alias("avg_risk_probability"))


def tier_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers per (from_tier, to_tier) between two scorings of the same customers."""
    pairs = before.select("customer_id", F.col("risk_tier").alias("from_tier")).join(
        after.select("customer_id", F.col("risk_tier").alias("to_tier")), "customer_id")
    return pairs.groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("customers"))


def moved_scores(current: DataFrame, new: DataFrame) -> DataFrame:
    """Customers whose probability differs between two scorings, with both probabilities and tiers."""
    def named(scores: DataFrame, name: str) -> DataFrame:
        return scores.select("customer_id", F.col("risk_probability").alias(f"{name}_probability"),
                             F.col("risk_tier").alias(f"{name}_tier"))
    return named(current, "current").join(named(new, "new"), "customer_id").filter(
        "current_probability <> new_probability").select(
        "customer_id", "current_probability", "new_probability", "current_tier", "new_tier")


def top_risk_customers(tiers: DataFrame, k: int = 100) -> DataFrame:
    """The k highest probabilities, ties broken by customer_id, ranked 1..k.

    The limit is the report itself; Spark keeps a k-row heap per task.
    """
    top = tiers.orderBy(F.col("risk_probability").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("risk_probability").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "risk_probability", "credit_score",
                      "risk_tier")


def risk_score_rows(scores: DataFrame, as_of: dt.datetime, model_version: str = "rule-v1") -> DataFrame:
    """Scores in the form of the score history table."""
    return scores.select(
        "customer_id",
        ts_literal(as_of).alias("score_timestamp"),
        F.round(F.col("risk_probability"), 4).cast("decimal(5,4)").alias("risk_probability"),
        F.col("credit_score").cast("int").alias("credit_score"),
        "risk_tier",
        F.lit(None).cast("string").alias("top_shap_factors"),
        F.lit(model_version).alias("model_version"),
    )


def new_interventions(before: DataFrame, now: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows of the intervention history for customers critical ``now`` who were not ``before``."""
    already = before.where("risk_tier = 'critical'").select("customer_id")
    entered = now.where("risk_tier = 'critical'").join(already, "customer_id", "left_anti")
    at = ts_literal(as_of)
    return entered.select(
        stable_uuid(F.lit("intervention"), F.col("customer_id"), F.unix_micros(at)).alias("intervention_id"), "customer_id",
        F.round("risk_probability", 4).cast("decimal(5,4)").alias("risk_score_at_trigger"),
        F.lit("critical_tier_outreach").alias("intervention_type"),
        F.coalesce("preferred_channel", F.lit("app")).alias("channel"), F.lit("sent").alias("status"),
        F.lit(None).cast("string").alias("outcome"), at.alias("triggered_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"))
