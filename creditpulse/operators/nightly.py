"""The three nightly batch features: salary delay, utility payment delay, spend trend.

Every function takes a list of evaluation instants, so one pass over the
transactions serves a single nightly run or a whole series of days: each
transaction is sent to the (few) instants it matters for and the results are
reduced per (customer, instant) with map-side combining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpulse.config import FLAGS, NIGHTLY, NightlyRules
from creditpulse.functions.scoring import salary_delay_days
from creditpulse.operators.common import reusable
from creditpulse.functions.timecols import from_millis, to_millis, ts_literal, utc, utc_date

BATCH_FEATURE_COLUMNS = ("customer_id", "feature_timestamp", "salary_delay_days",
                         "utility_payment_avg_delay_days", "discretionary_spend_trend")


def _instants(as_of: list[dt.datetime]) -> Column:
    return F.array(*[F.lit(to_millis(t)) for t in as_of])


def utility_delay_totals(transactions: DataFrame, as_of: list[dt.datetime],
                         rules: NightlyRules = NIGHTLY) -> DataFrame:
    """Per (customer, instant): mean over months of max(0, day of the month's first utility payment - due day).

    A month counts at instant t when its first payment is at or before t.
    """
    latest = max(as_of)
    paid = transactions.filter(
        (F.col("direction") == FLAGS.debit) & (F.col("status") == FLAGS.success)
        & (F.col("merchant_category_code") == rules.utility_mcc)
        & (F.col("txn_timestamp") <= ts_literal(latest)))
    first = (paid.groupBy("customer_id", F.trunc(utc_date("txn_timestamp"), "month").alias("_month"))
             .agg(F.min("txn_timestamp").alias("_first")))
    first_ms = F.unix_millis("_first")
    delay = F.greatest(F.dayofmonth(utc_date("_first")) - F.lit(rules.due_day), F.lit(0))
    spread = first.select("customer_id", delay.alias("_delay"),
                          F.explode(F.filter(_instants(as_of), lambda t: first_ms <= t)).alias("_at"))
    return (spread.groupBy("customer_id", "_at")
            .agg(F.round(F.sum("_delay").cast("decimal(20,0)") / F.count(F.lit(1)), 1)
                 .cast("decimal(5,1)").alias("utility_payment_avg_delay_days")))


def spend_trend_totals(flagged: DataFrame, as_of: list[dt.datetime], rules: NightlyRules = NIGHTLY) -> DataFrame:
    """Per (customer, instant t): spend of (t - p, t] over that of (t - 2p, t - p], 2 places."""
    p = rules.trend_period_ms
    us = F.unix_micros("txn_timestamp")

    def recent(t: Column) -> Column:
        return (us > (t - p) * 1000) & (us <= t * 1000)

    def earlier(t: Column) -> Column:
        return (us > (t - 2 * p) * 1000) & (us <= (t - p) * 1000)

    spread = (flagged.filter(F.col("discretionary"))
              .select("customer_id", "amount", "txn_timestamp",
                      F.explode(F.filter(_instants(as_of), lambda t: recent(t) | earlier(t))).alias("_at")))
    at = F.col("_at")
    sums = spread.groupBy("customer_id", "_at").agg(
        F.sum(F.when(recent(at), F.col("amount")).otherwise(F.lit(0))).alias("_recent"),
        F.sum(F.when(earlier(at), F.col("amount")).otherwise(F.lit(0))).alias("_earlier"))
    ratio = F.when(F.col("_earlier") != 0, F.round(F.col("_recent") / F.col("_earlier"), 2))
    return sums.select("customer_id", "_at", ratio.cast("decimal(15,2)").alias("discretionary_spend_trend"))


def nightly_batch_features(customers: DataFrame, flagged: DataFrame, as_of: dt.datetime | list[dt.datetime],
                           rules: NightlyRules = NIGHTLY) -> DataFrame:
    """One row per customer and instant with the three batch features.

    ``flagged`` carries every transaction column, so one parse feeds both
    transaction features.
    """
    instants = as_of if isinstance(as_of, list) else [as_of]
    matters = F.col("discretionary") | (F.col("merchant_category_code") == rules.utility_mcc)
    flagged = flagged.filter(matters & (F.col("txn_timestamp") <= ts_literal(max(instants))))
    flagged = reusable(flagged.select("customer_id", "txn_timestamp", "amount", "direction", "status",
                                      "merchant_category_code", "discretionary"))
    day_of = {to_millis(t): utc(t).day for t in instants}
    day = None
    for ms, d in day_of.items():
        day = F.when(F.col("_at") == ms, F.lit(d)) if day is None else day.when(F.col("_at") == ms, F.lit(d))
    base = customers.select("customer_id", "expected_salary_day", F.explode(_instants(instants)).alias("_at"))
    base = base.select("customer_id", "_at", salary_delay_days(day, "expected_salary_day").alias("salary_delay_days"))
    out = (base.join(utility_delay_totals(flagged, instants, rules), ["customer_id", "_at"], "left")
           .join(spend_trend_totals(flagged, instants, rules), ["customer_id", "_at"], "left"))
    return out.select("customer_id", from_millis("_at").alias("feature_timestamp"), "salary_delay_days",
                      "utility_payment_avg_delay_days", "discretionary_spend_trend")


def utility_payment_avg_delay(customers: DataFrame, transactions: DataFrame, as_of: dt.datetime,
                              rules: NightlyRules = NIGHTLY) -> DataFrame:
    """One row per customer: the mean monthly utility payment delay at as_of, NULL without payments."""
    totals = utility_delay_totals(transactions, [as_of], rules).drop("_at")
    return customers.select("customer_id").join(totals, "customer_id", "left")


def discretionary_spend_trend(customers: DataFrame, flagged: DataFrame, as_of: dt.datetime,
                              rules: NightlyRules = NIGHTLY) -> DataFrame:
    """One row per customer: this period's discretionary spend over the previous period's."""
    totals = spend_trend_totals(flagged, [as_of], rules).drop("_at")
    return customers.select("customer_id").join(totals, "customer_id", "left")
