"""Seven trailing 7-day features per customer: per event, at expiry, at an instant, per day.

Features of a window (all additive, so a window's totals are a running sum of
what enters it less what leaves it):

- discretionary_spend_7d: amount over discretionary rows
- atm_withdrawals_count_7d, lending_app_txn_count_7d, failed_autodebits_count_7d: flag counts
- weighted_lending_risk_7d: merchant risk score over lending rows
- total_txn_count_7d: all rows, credits and failures included
- avg_txn_amount_7d: total amount / total count, half-up to 2 places; 0.00 when empty
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.config import DAY_MS, ROLLING, RollingSpec
from creditpulse.functions.timecols import to_millis
from creditpulse.operators.common import reusable
from creditpulse.operators.cumulative import cumulative_at
from creditpulse.schemas import FEATURE_VECTOR_COLUMNS, MONEY

MEASURES = ["_spend", "_atm", "_lending", "_risk", "_failed", "_total", "_amount"]


def event_measures(flagged: DataFrame, *keep: str) -> DataFrame:
    """Per transaction: customer, epoch ms and the additive contributions to each feature; ``keep`` names further columns."""
    zero = F.lit(0).cast(MONEY)
    return flagged.select(
        "customer_id", "timestamp_ms", "txn_id",
        F.when(F.col("discretionary"), F.col("amount")).otherwise(zero).alias("_spend"),
        F.col("atm").cast("long").alias("_atm"),
        F.col("lending").cast("long").alias("_lending"),
        F.when(F.col("lending"), F.col("merchant_risk_score").cast(MONEY)).otherwise(zero).alias("_risk"),
        F.col("failed_autodebit").cast("long").alias("_failed"),
        F.lit(1).cast("long").alias("_total"),
        F.col("amount").alias("_amount"), *keep,
    )


def vector_columns(spend: Column, atm: Column, lending: Column, risk: Column, failed: Column,
                   total: Column, amount: Column) -> list[Column]:
    """The seven output features from window totals."""
    avg = F.when(total == 0, F.lit(0).cast(MONEY)).otherwise(
        F.round(amount.cast("decimal(25,2)") / total, 2))
    return [
        spend.cast(MONEY).alias("discretionary_spend_7d"),
        atm.cast("long").alias("atm_withdrawals_count_7d"),
        lending.cast("long").alias("lending_app_txn_count_7d"),
        risk.cast(MONEY).alias("weighted_lending_risk_7d"),
        failed.cast("long").alias("failed_autodebits_count_7d"),
        total.cast("long").alias("total_txn_count_7d"),
        avg.cast(MONEY).alias("avg_txn_amount_7d"),
    ]


def _negated(c: str, m: DataFrame) -> Column:
    return (-F.col(c)).cast(m.schema[c].dataType).alias(c)


def _running_windows(m: DataFrame, spec: RollingSpec, also: tuple[str, ...] = ()) -> DataFrame:
    """Each transaction as it enters a customer's window and as it leaves it, with the window's totals at that time.

    A window's totals are the running sum of what entered less what left, so
    two rows per transaction give both kinds of vector.  At time x the rows
    that enter come first and see [x - W, x]; then those of x - W leave and see
    (x - W, x].  ``again`` marks further rows that leave at the same time.

    Only customers with more than ``spec.busy_rows`` transactions are split by
    time bucket; the totals of their earlier buckets are added back.  ``also``
    names further columns whose window totals are wanted as they are.
    """
    summed = [*MEASURES, *also]
    busy = reusable(m.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > F.lit(spec.busy_rows)).select(
        "customer_id", F.lit(True).alias("_busy")))
    t, w = F.col("timestamp_ms"), F.lit(spec.window_ms)
    enters = F.struct((t * 2).alias("_at"), F.col("txn_id").alias("txn_id"), *[F.col(c).alias(c) for c in summed])
    leaves = F.struct(((t + w) * 2 + 1).alias("_at"), F.lit(None).cast("string").alias("txn_id"), *[_negated(c, m) for c in summed])
    rows = m.join(F.broadcast(busy), "customer_id", "left").select("customer_id", "_busy", F.explode(F.array(enters, leaves)).alias("_r")).select(
        "customer_id", "_r.*",
        F.when(F.col("_busy"), F.floor(F.shiftright("_r._at", 1) / F.lit(spec.bucket_ms)).cast("long")).alias("_bucket"))

    in_order = Window.partitionBy("customer_id", "_bucket").orderBy("_at")
    upto = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select("customer_id", "_bucket", "_at", "txn_id", F.lag("_at").over(in_order).eqNullSafe(F.col("_at")).alias("again"),
                        *[F.sum(c).over(upto).alias(c) for c in summed])
    totals = rows.filter(F.col("_bucket").isNotNull()).groupBy("customer_id", "_bucket").agg(*[F.sum(c).alias(c) for c in summed])
    before = Window.partitionBy("customer_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("customer_id", "_bucket", *[F.sum(c).over(before).alias(f"_before{c}") for c in summed])
    total = {c: F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_before{c}"), F.lit(0)) for c in summed}
    return local.join(earlier, ["customer_id", "_bucket"], "left").select(
        "customer_id", "txn_id", F.shiftright("_at", 1).alias("timestamp_ms"), (F.col("_at") % 2 != 0).alias("expiry"), "again",
        *vector_columns(*[total[c] for c in MEASURES]), *[total[c].alias(c) for c in also])


def _window_difference(rows: DataFrame, spec: RollingSpec) -> DataFrame:
    """Vectors per (customer, tag): upper-end totals minus lower-end totals.

    Repeated probes of one tag and side share a value, so ``max`` picks it.
    """
    at = cumulative_at(rows, "customer_id", "timestamp_ms", MEASURES, spec.bucket_ms)
    diff = [(F.max(F.when(F.col("_side") > 0, F.col(m))) - F.max(F.when(F.col("_side") < 0, F.col(m)))).alias(m)
            for m in MEASURES]
    when_hi = F.max(F.when(F.col("_side") > 0, F.col("timestamp_ms"))).alias("timestamp_ms")
    agg = at.groupBy("customer_id", "_tag").agg(when_hi, *diff)
    return agg.select("customer_id", "_tag", "timestamp_ms", *vector_columns(*[F.col(m) for m in MEASURES]))


def rolling_features(flagged: DataFrame, spec: RollingSpec = ROLLING) -> DataFrame:
    """One vector per transaction over [t - W, t], both ends inclusive."""
    entered = _running_windows(reusable(event_measures(flagged)), spec).filter(~F.col("expiry"))
    return entered.select("customer_id", "txn_id", "timestamp_ms", *FEATURE_VECTOR_COLUMNS)


def late_corrections(flagged: DataFrame, late: DataFrame, spec: RollingSpec = ROLLING) -> DataFrame:
    """The event vectors that are missing or wrong if the transactions with the ids ``late`` were left out.

    These are the vectors whose window holds a late transaction: every
    transaction counts in total_txn_count_7d, so leaving one out always shows.
    Only customers with late transactions are computed.
    """
    marked = flagged.join(late.select("txn_id").distinct().withColumn("_late", F.lit(1).cast("long")), "txn_id", "left")
    customers = marked.filter("_late = 1").select("customer_id").distinct()
    rows = marked.join(customers, "customer_id", "left_semi")
    m = reusable(event_measures(rows, "_late").fillna(0, ["_late"]))
    held = _running_windows(m, spec, ("_late",)).filter(~F.col("expiry") & (F.col("_late") > 0))
    return held.select("customer_id", "txn_id", "timestamp_ms", *FEATURE_VECTOR_COLUMNS)


def expiry_features(flagged: DataFrame, spec: RollingSpec = ROLLING) -> DataFrame:
    """One vector per customer and distinct event time t, at T = t + W over (T - W, T]."""
    left = _running_windows(reusable(event_measures(flagged)), spec).filter(F.col("expiry") & ~F.col("again"))
    return left.select("customer_id", "timestamp_ms", *FEATURE_VECTOR_COLUMNS)


def vectors_between(flagged: DataFrame, since_ms: int, until_ms: int, spec: RollingSpec = ROLLING) -> DataFrame:
    """Event vectors from ``since_ms`` on and expiry vectors from then to ``until_ms``, in one pass.

    ``flagged`` must hold the transactions from since_ms - W on.  ``expiry``
    tells the two kinds apart; an expiry vector has no txn_id.
    """
    at = F.col("timestamp_ms")
    wanted = F.when(F.col("expiry"), ~F.col("again") & at.between(since_ms, until_ms)).otherwise(at >= F.lit(since_ms))
    return _running_windows(event_measures(flagged), spec).filter(wanted).select(
        "customer_id", "expiry", "txn_id", "timestamp_ms", *FEATURE_VECTOR_COLUMNS)


def _window_aggregate(m: DataFrame) -> list[Column]:
    return [F.sum(c).alias(c) for c in MEASURES]


def snapshot_totals(flagged: DataFrame, as_of: dt.datetime, spec: RollingSpec = ROLLING) -> DataFrame:
    """Per customer with transactions in [as_of - W, as_of]: the window's additive totals.

    A filtered aggregation: it combines map-side, so a busy customer costs
    one partial row per task.
    """
    as_of_ms = to_millis(as_of)
    m = event_measures(flagged).filter(
        (F.col("timestamp_ms") >= F.lit(as_of_ms - spec.window_ms)) & (F.col("timestamp_ms") <= F.lit(as_of_ms)))
    return m.groupBy("customer_id").agg(*_window_aggregate(m))


def feature_snapshot(flagged: DataFrame, customers: DataFrame, as_of: dt.datetime,
                     spec: RollingSpec = ROLLING, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every customer's vector at one instant over [as_of - W, as_of]; zeros when empty.

    ``extra`` customer columns are carried through, so callers need no second join.
    """
    joined = customers.select("customer_id", *extra).join(snapshot_totals(flagged, as_of, spec), "customer_id",
                                                           "left")
    filled = [F.coalesce(F.col(c), F.lit(0)) for c in MEASURES]
    return joined.select("customer_id", F.lit(to_millis(as_of)).alias("timestamp_ms"), *vector_columns(*filled),
                         *extra)


def daily_feature_panel(flagged: DataFrame, customers: DataFrame, first_day: dt.date, last_day: dt.date,
                        spec: RollingSpec = ROLLING) -> DataFrame:
    """feature_snapshot at every midnight from first_day to last_day, for every customer.

    A transaction is added on the first midnight whose window holds it and
    taken off after the last one.  These changes are summed per customer and
    day, and their running totals hold until the customer's next change; every
    customer starts with an empty change on the first day.
    """
    first_ms = to_millis(dt.datetime.combine(first_day, dt.time(), dt.timezone.utc))
    last_ms = to_millis(dt.datetime.combine(last_day, dt.time(), dt.timezone.utc))
    first, last = first_ms // DAY_MS, last_ms // DAY_MS
    m = event_measures(flagged)
    enters = F.greatest(F.ceil(F.col("timestamp_ms") / F.lit(DAY_MS)).cast("long"), F.lit(first))
    leaves = F.floor((F.col("timestamp_ms") + F.lit(spec.window_ms)) / F.lit(DAY_MS)).cast("long") + 1
    both = F.array(F.struct(enters.alias("_day"), *[F.col(c).alias(c) for c in MEASURES]),
                   F.struct(leaves.alias("_day"), *[_negated(c, m) for c in MEASURES]))
    changes = m.filter(enters < leaves).select("customer_id", F.explode(both).alias("_c")).select(
        "customer_id", "_c.*", F.lit(0).alias("_known")).filter(F.col("_day") <= F.lit(last))
    starts = customers.select("customer_id").distinct().select(
        "customer_id", F.lit(first).cast("long").alias("_day"), *[F.lit(0).cast(m.schema[c].dataType).alias(c) for c in MEASURES],
        F.lit(1).alias("_known"))
    daily = changes.unionByName(starts).groupBy("customer_id", "_day").agg(*[F.sum(c).alias(c) for c in (*MEASURES, "_known")])
    in_order = Window.partitionBy("customer_id").orderBy("_day")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = daily.select("customer_id", "_day", F.lead("_day", 1, last + 1).over(in_order).alias("_next"),
                        *[F.sum(c).over(upto).alias(c) for c in (*MEASURES, "_known")]).filter(F.col("_known") > 0)
    vectors = held.select("customer_id", "_day", "_next", *vector_columns(*[F.coalesce(F.col(c), F.lit(0)) for c in MEASURES]))
    return vectors.select("customer_id", F.explode(F.sequence("_day", F.col("_next") - 1)).alias("_day"), *FEATURE_VECTOR_COLUMNS).select(
        "customer_id", F.date_from_unix_date(F.col("_day").cast("int")).alias("snapshot_date"), *FEATURE_VECTOR_COLUMNS)


def latest_features_at(flagged: DataFrame, as_of: dt.datetime, spec: RollingSpec = ROLLING) -> DataFrame:
    """Each customer's newest event or expiry vector at or before as_of, computed directly.

    The newest candidate time per customer is L = max(last event <= as_of,
    (last event <= as_of - W) + W), an expiry winning a tie.  Its window is
    [L - W, L] for an event and (L - W, L] for an expiry; both lie inside
    (as_of - 2W, as_of], so cumulative totals over those two weeks are probed
    at the two ends, split by (customer, time bucket).  Equal to
    ``latest_features`` over the full event and expiry series.
    """
    as_of_ms = to_millis(as_of)
    w = spec.window_ms
    m = reusable(event_measures(flagged).drop("txn_id").filter(F.col("timestamp_ms") <= F.lit(as_of_ms)))
    last = m.groupBy("customer_id").agg(
        F.max("timestamp_ms").alias("_last"),
        F.max(F.when(F.col("timestamp_ms") <= F.lit(as_of_ms - w), F.col("timestamp_ms"))).alias("_old"))
    expiry_at = F.col("_old") + F.lit(w)
    is_expiry = expiry_at.isNotNull() & (expiry_at >= F.col("_last"))
    upper = F.when(is_expiry, expiry_at).otherwise(F.col("_last"))
    lower = upper - F.lit(w) - F.when(is_expiry, F.lit(0)).otherwise(F.lit(1))
    ends = last.select("customer_id", F.explode(F.array(
        F.struct(upper.alias("timestamp_ms"), F.lit(1).alias("_side")),
        F.struct(lower.alias("timestamp_ms"), F.lit(-1).alias("_side")))).alias("_end"))
    probes = ends.select("customer_id", "_end.timestamp_ms", F.lit(True).alias("_probe"), F.lit(0).alias("_tag"),
                         "_end._side", *[F.lit(0).cast(m.schema[c].dataType).alias(c) for c in MEASURES])
    recent = m.filter(F.col("timestamp_ms") > F.lit(as_of_ms - 2 * w)).select(
        "customer_id", "timestamp_ms", F.lit(False).alias("_probe"), F.lit(0).alias("_tag"), F.lit(0).alias("_side"),
        *MEASURES)
    return _window_difference(recent.unionByName(probes), spec).drop("_tag")


def latest_features(rolling: DataFrame, expiry: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each customer's newest vector at or before as_of; at equal times expiry beats event.

    The definition over the full event and expiry series; the store's net
    content after any arrival order.
    """
    as_of_ms = to_millis(as_of)
    cand = (rolling.select("customer_id", "timestamp_ms", *FEATURE_VECTOR_COLUMNS, F.lit(0).alias("_kind"))
            .unionByName(expiry.select("customer_id", "timestamp_ms", *FEATURE_VECTOR_COLUMNS,
                                       F.lit(1).alias("_kind")))
            .filter(F.col("timestamp_ms") <= F.lit(as_of_ms)))
    best = F.max_by(F.struct("timestamp_ms", *FEATURE_VECTOR_COLUMNS), F.struct("timestamp_ms", "_kind"))
    return (cand.groupBy("customer_id").agg(best.alias("_v"))
            .select("customer_id", "_v.timestamp_ms", *[f"_v.{c}" for c in FEATURE_VECTOR_COLUMNS]))


def online_feature_hashes(latest: DataFrame) -> DataFrame:
    """Latest vectors as (key, fields): 'customer_features:<id>' and nine string fields.

    Money fields are decimal(15,2), whose text form keeps exactly two places;
    counts and the time are integers.
    No savings field is written.
    """
    fields = F.create_map(
        F.lit("customer_id"), F.col("customer_id"),
        F.lit("timestamp_ms"), F.col("timestamp_ms").cast("string"),
        F.lit("discretionary_spend_7d"), F.col("discretionary_spend_7d").cast("string"),
        F.lit("atm_withdrawals_count_7d"), F.col("atm_withdrawals_count_7d").cast("string"),
        F.lit("lending_app_txn_count_7d"), F.col("lending_app_txn_count_7d").cast("string"),
        F.lit("weighted_lending_risk_7d"), F.col("weighted_lending_risk_7d").cast("string"),
        F.lit("failed_autodebits_count_7d"), F.col("failed_autodebits_count_7d").cast("string"),
        F.lit("total_txn_count_7d"), F.col("total_txn_count_7d").cast("string"),
        F.lit("avg_txn_amount_7d"), F.col("avg_txn_amount_7d").cast("string"),
    )
    return latest.select(F.concat(F.lit("customer_features:"), F.col("customer_id")).alias("key"),
                         fields.alias("fields"))
