"""Table-folder entry points for the transaction, rolling-feature and scoring queries.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.config import DEFAULT_AS_OF, ROLLING, UTC, WINDOW_MS
from creditpulse.functions.timecols import to_millis, utc_date
from creditpulse.operators import rolling as R
from creditpulse.operators import scores as SC
from creditpulse.operators import transactions as TX
from creditpulse.operators.common import reusable
from creditpulse.operators.lookup import upsert_merchant_risk
from creditpulse.operators.store import history_rows_from_vectors
from creditpulse.sources.tables import Tables

# Columns the 7-day features read from a flagged transaction.
FLAG_INPUTS = ("customer_id", "txn_id", "timestamp_ms", "amount", "merchant_risk_score", "discretionary", "atm",
               "lending", "failed_autodebit")


def flagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted, enriched transactions with the five predicate flags and epoch ms."""
    t = Tables(spark, base_dir)
    return TX.flagged_transactions(t.txn_messages, t.merchant_risk)


def parse_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed transactions from the raw topic, one per txn_id (earliest delivery wins)."""
    return TX.parse_transactions(Tables(spark, base_dir).txn_messages)


def rejected_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: topic records that cannot be accepted, with the first reason and the raw value."""
    return TX.rejected_transactions(Tables(spark, base_dir).txn_messages)


def enrich_merchant_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted transactions with the merchant risk score and category of their code."""
    t = Tables(spark, base_dir)
    return TX.enrich_merchant_risk(TX.parse_transactions(t.txn_messages), t.merchant_risk).select(
        *TX.ENRICHED_COLUMNS)


def transaction_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five predicates behind the rolling features, per accepted transaction."""
    return flagged(spark, base_dir).select(*TX.FLAG_COLUMNS)


def keyed_json_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted transactions as JSON messages keyed by customer, ready for a topic."""
    return TX.keyed_json_messages(parse_transactions(spark, base_dir))


def rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven 7-day features at every accepted transaction."""
    return R.rolling_features(flagged(spark, base_dir))


def expiry_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven features when each transaction time leaves the 7-day window."""
    return R.expiry_features(flagged(spark, base_dir))


def feature_snapshot(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The seven features of every customer at one instant."""
    return R.feature_snapshot(flagged(spark, base_dir), Tables(spark, base_dir).customers, as_of)


def daily_feature_panel(spark: SparkSession, base_dir: str, first_day: dt.date = dt.date(2024, 1, 8),
                        last_day: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """The seven features of every customer at every midnight of a period."""
    return R.daily_feature_panel(flagged(spark, base_dir), Tables(spark, base_dir).customers, first_day, last_day)


def latest_features(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's newest event or expiry vector at a given time."""
    return R.latest_features_at(flagged(spark, base_dir), as_of)


def online_feature_hashes(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The latest vectors as key-value hashes of nine string fields."""
    return R.online_feature_hashes(latest_features(spark, base_dir, as_of))


def backfill_feature_history(spark: SparkSession, base_dir: str,
                             start: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=UTC),
                             end: dt.datetime = dt.datetime(2024, 3, 15, tzinfo=UTC)) -> DataFrame:
    """Streaming-view history rows for [start, end), from windows computed over the full input."""
    start_ms, end_ms = to_millis(start), to_millis(end)
    f = flagged(spark, base_dir).filter(
        (F.col("timestamp_ms") >= F.lit(start_ms - WINDOW_MS - 1)) & (F.col("timestamp_ms") < F.lit(end_ms)))
    vectors = R.rolling_features(f, ROLLING).filter(F.col("timestamp_ms") >= F.lit(start_ms))
    return history_rows_from_vectors(vectors)


def risk_tier_as_of(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's rule score and tier at one date, from the raw topic."""
    t = Tables(spark, base_dir)
    return SC.risk_tier_as_of(flagged(spark, base_dir), t.customers, as_of).select(*SC.RISK_TIER_COLUMNS)


def tier_counts_by_region(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers and mean probability per region and tier at a date."""
    t = Tables(spark, base_dir)
    tiers = SC.risk_tier_as_of(flagged(spark, base_dir), t.customers, as_of, extra=("region",))
    return SC.tier_counts_by_region(tiers)


def _flagged_before(spark: SparkSession, base_dir: str, *dates: dt.datetime) -> DataFrame:
    """Flagged transactions in the 7-day windows that end at the dates, written once for all of them."""
    t = F.col("timestamp_ms")
    inside = [t.between(to_millis(d) - WINDOW_MS, to_millis(d)) for d in dates]
    return reusable(flagged(spark, base_dir).select(*FLAG_INPUTS).where(reduce(or_, inside)))


def tier_transitions(spark: SparkSession, base_dir: str,
                     from_date: dt.datetime = dt.datetime(2024, 2, 15, tzinfo=UTC),
                     to_date: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers moving between tiers from one date to another."""
    t = Tables(spark, base_dir)
    f = _flagged_before(spark, base_dir, from_date, to_date)
    return SC.tier_transitions(SC.risk_tier_as_of(f, t.customers, from_date),
                               SC.risk_tier_as_of(f, t.customers, to_date))


def interventions_to_trigger(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             previous_run: dt.datetime | None = None) -> DataFrame:
    """One outreach for every customer who entered the critical tier since the previous scoring run."""
    t = Tables(spark, base_dir)
    previous_run = previous_run or as_of - dt.timedelta(days=1)
    f = _flagged_before(spark, base_dir, previous_run, as_of)
    before = SC.risk_tier_as_of(f, t.customers, previous_run)
    now = SC.risk_tier_as_of(f, t.customers, as_of, extra=("preferred_channel",))
    return SC.new_interventions(before, now, as_of)


def merchant_risk_impact(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers whose risk score the pending changes of the merchant risk lookup would move.

    The lookup itself is only read.
    """
    t = Tables(spark, base_dir)
    recent = reusable(TX.parse_transactions(t.txn_messages).filter(
        F.unix_millis("txn_timestamp").between(to_millis(as_of) - WINDOW_MS, to_millis(as_of))).select(
        "customer_id", "txn_id", "txn_timestamp", "amount", "merchant_category_code", "txn_type", "direction", "status"))

    def scored(lookup: DataFrame) -> DataFrame:
        return SC.risk_tier_as_of(TX.add_flags(TX.enrich_merchant_risk(recent, lookup)), t.customers, as_of)

    return SC.moved_scores(scored(t.merchant_risk), scored(upsert_merchant_risk(t.merchant_risk, t.merchant_risk_updates)))


def top_risk_customers(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       k: int = 100) -> DataFrame:
    """The k customers with the highest probability at a date, ranked."""
    t = Tables(spark, base_dir)
    return SC.top_risk_customers(SC.risk_tier_as_of(flagged(spark, base_dir), t.customers, as_of), k)


def daily_category_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled debits per UTC day and merchant risk category: count, spend, distinct customers."""
    f = flagged(spark, base_dir).filter(F.col("settled_debit"))
    return (f.groupBy(utc_date("txn_timestamp").alias("txn_date"), "merchant_risk_category")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(25,2)").alias("spend"),
                 F.count_distinct("customer_id").alias("customers")))


def with_late_transactions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """All flagged transactions, and the ids of those that a 60-second watermark dropped from the live run."""
    t = Tables(spark, base_dir)
    kept = TX.accepted_transactions(t.txn_messages, with_position=True)
    f = TX.add_flags(TX.enrich_merchant_risk(kept, t.merchant_risk))
    f = reusable(f.select(*FLAG_INPUTS, "txn_timestamp", *TX.MESSAGE_ORDER))
    return f, reusable(TX.late_transactions(f, stored=True).select("txn_id"))


def repaired_store(f: DataFrame, late: DataFrame) -> DataFrame:
    """The online store after the late transactions among ``f`` are brought back.

    ``repaired`` marks customers whose vector the live run had missing or wrong.
    The store is computed from all accepted transactions, so a second repair
    changes nothing and no vector gives way to an older one.
    """
    last = f.agg(F.max("timestamp_ms")).first()[0] or 0
    as_of = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=last)
    live = R.latest_features_at(f.join(late, "txn_id", "left_anti"), as_of)
    store = R.latest_features_at(f, as_of)
    values = [c for c in store.columns if c != "customer_id"]
    before = live.select("customer_id", F.struct(*values).alias("_before"))
    return store.join(before, "customer_id", "left").select(
        *store.columns, (~F.struct(*values).eqNullSafe(F.col("_before"))).alias("repaired"))
