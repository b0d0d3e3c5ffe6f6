"""What happened to customers after they were scored or contacted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.config import DAY_MS
from creditpulse.functions.timecols import to_millis, utc_date
from creditpulse.operators.common import reusable

DAY_US = DAY_MS * 1000


def score_backtest(scored: DataFrame, outcomes: DataFrame, dates: list[dt.datetime], days: int = 30) -> DataFrame:
    """Per scoring date and risk tier: customers, and how many of them went bad in the days after.

    ``scored`` has one row per customer and date (customer_id, score_date,
    risk_tier, risk_probability).  A customer went bad with any outcome in
    (date, date + days], however many there are.
    """
    at = F.unix_micros("occurred_at")
    starts = F.array(*[F.lit(to_millis(d) * 1000) for d in dates])
    hit = F.filter(starts, lambda d: (at > d) & (at <= d + F.lit(days * DAY_US)))
    bad = outcomes.select("customer_id", F.explode(hit).alias("_start")).select(
        "customer_id", F.date_from_unix_date((F.col("_start") / DAY_US).cast("int")).alias("score_date"),
        F.lit(1).alias("_bad")).distinct()
    counted = scored.join(bad, ["customer_id", "score_date"], "left").groupBy("score_date", "risk_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("risk_probability").alias("avg_risk_probability"),
        F.count("_bad").alias("bad_customers"))
    return counted.withColumn("bad_rate", F.col("bad_customers") / F.col("customers"))


def intervention_outcomes(interventions: DataFrame, outcomes: DataFrame, days: int = 30) -> DataFrame:
    """Results, time to resolution and later credit trouble per kind of intervention, channel and outcome.

    Credit outcomes are reduced to the first and last time per customer and
    day, and each contact looks at the days after it, so a customer with many
    of both is never matched row by row.
    """
    start = F.unix_micros("triggered_at")
    day = F.floor(F.unix_micros("occurred_at") / F.lit(DAY_US)).alias("_day")
    trouble = outcomes.groupBy("customer_id", day).agg(
        F.min(F.unix_micros("occurred_at")).alias("_first"), F.max(F.unix_micros("occurred_at")).alias("_last"))
    first_day = F.floor(start / F.lit(DAY_US))
    contacts = interventions.select("customer_id", "triggered_at").distinct().select(
        "*", F.explode(F.sequence(first_day, first_day + F.lit(days))).alias("_day"))
    bad = contacts.join(trouble, ["customer_id", "_day"]).where(
        (F.col("_last") > start) & (F.col("_first") <= start + F.lit(days * DAY_US))).select(
        "customer_id", "triggered_at", F.lit(1).alias("_bad")).distinct()
    kind = ["intervention_type", "channel"]
    counted = interventions.join(bad, ["customer_id", "triggered_at"], "left").groupBy(*kind, "outcome").agg(
        F.count(F.lit(1)).alias("interventions"),
        F.avg(F.col("risk_score_at_trigger").cast("double")).alias("avg_risk_at_trigger"),
        F.avg((F.unix_micros("resolved_at") - start) / F.lit(DAY_US)).alias("avg_days_to_resolve"),
        F.count("_bad").alias("went_bad_30d"))
    share = F.col("interventions") / F.sum("interventions").over(Window.partitionBy(*kind))
    return counted.select(*kind, "outcome", "interventions", share.alias("share"), "avg_risk_at_trigger",
                          "avg_days_to_resolve", "went_bad_30d")


def intervention_effect(interventions: DataFrame, scored: DataFrame, outcomes: DataFrame, days: int = 30) -> DataFrame:
    """Per kind of intervention: how many contacted customers went bad, and how many of their peers.

    ``scored`` has every customer's credit_score at the start of each day
    (score_date) with an intervention.  The peers of a contacted customer have the same
    score that day and no intervention from ``days`` before it to ``days`` after.
    Peers are counted per day and score, never paired with the contacted ones.
    The days around contacts and outcomes are many times their rows, so they are
    joined by a sort in the tasks and never sent whole to each of them.
    """
    def near(rows: DataFrame, at: str, first: int, last: int, name: str) -> DataFrame:
        day = utc_date(at)
        dates = F.explode(F.sequence(F.date_add(day, first), F.date_add(day, last))).alias("score_date")
        return rows.select("customer_id", dates).distinct().withColumn(name, F.lit(1)).hint("merge")

    judged = reusable(scored.select("customer_id", "score_date", "credit_score")
                      .join(near(interventions, "triggered_at", -days, days, "contacted"), ["customer_id", "score_date"], "left")
                      .join(near(outcomes, "occurred_at", -days, -1, "bad"), ["customer_id", "score_date"], "left")
                      .fillna(0, ["contacted", "bad"]))
    peers = judged.filter("contacted = 0").groupBy("score_date", "credit_score").agg(F.avg("bad").alias("peers_bad"))
    contacted = interventions.select("customer_id", "intervention_type", utc_date("triggered_at").alias("score_date")).join(
        judged, ["customer_id", "score_date"]).join(peers, ["score_date", "credit_score"], "left")
    return contacted.groupBy("intervention_type").agg(
        F.count(F.lit(1)).alias("interventions"), F.count("peers_bad").alias("matched"),
        F.avg(F.when(F.col("peers_bad").isNotNull(), F.col("bad"))).alias("bad_rate"),
        F.avg("peers_bad").alias("peer_bad_rate"))
