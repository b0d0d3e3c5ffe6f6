"""Properties on generated inputs: brute-force equality, row preservation, layout independence."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from builders import T0, merchant_risk, messages, txn_json
from creditpulse.config import RollingSpec
from creditpulse.functions.timecols import to_millis
from creditpulse.operators import rolling as R
from creditpulse.operators import transactions as TX
from plan_text import formatted_plan

MCCS = ["5812", "6011", "6051", "6012", "7801", "4900", "5411", "9999", None]
RISK = {"5812": (Decimal("0.10"), "low"), "6011": (Decimal("0.55"), "high"), "6051": (Decimal("0.90"), "critical"),
        "4900": (Decimal("0.05"), "low"), "7801": (Decimal("0.92"), "critical"), "6012": (Decimal("0.65"), "high"),
        "5411": (Decimal("0.05"), "low")}

txn = st.fixed_dictionaries({
    "customer_id": st.sampled_from(["A", "B", "C"]),
    # Offsets in ms over about three weeks, on a coarse grid so that ties and window edges occur.
    "ms": st.integers(0, 21 * 4).map(lambda k: k * 21_600_000) | st.sampled_from([0, 1, 604_800_000, 604_800_001]),
    "amount": st.integers(0, 500_000).map(lambda c: Decimal(c) / 100),
    "direction": st.sampled_from(["debit", "credit", "Debit"]),
    "status": st.sampled_from(["success", "failed", "SUCCESS"]),
    "mcc": st.sampled_from(MCCS),
    "txn_type": st.sampled_from(["UPI", "ATM", "auto_debit", "Card"]),
})

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _build(spark, rows):
    txns = []
    values = []
    for i, r in enumerate(rows):
        r = dict(r, txn_id=f"t{i:03d}")
        txns.append(brute.flags(r, RISK))
        at = T0 + dt.timedelta(milliseconds=r["ms"])
        values.append(txn_json(r["txn_id"], r["customer_id"], at, str(r["amount"]), direction=r["direction"],
                               status=r["status"], mcc=r["mcc"], txn_type=r["txn_type"]))
    base = to_millis(T0)
    for t in txns:
        t["ms"] += base
    flagged = TX.flagged_transactions(messages(spark, values), merchant_risk(spark))
    return txns, flagged


def _vec(r):
    return (r.discretionary_spend_7d, r.atm_withdrawals_count_7d, r.lending_app_txn_count_7d,
            r.weighted_lending_risk_7d, r.failed_autodebits_count_7d, r.total_txn_count_7d, r.avg_txn_amount_7d)


@SETTINGS
@given(rows=st.lists(txn, min_size=1, max_size=25), bucket_h=st.sampled_from([1, 24, 24 * 30]))
def test_rolling_and_expiry_equal_brute_force(spark, rows, bucket_h):
    txns, flagged = _build(spark, rows)
    spec = RollingSpec(bucket_ms=bucket_h * 3_600_000)
    got = {r.txn_id: _vec(r) for r in R.rolling_features(flagged, spec).collect()}
    assert got == brute.rolling(txns)
    exp = {(r.customer_id, r.timestamp_ms): _vec(r) for r in R.expiry_features(flagged, spec).collect()}
    assert exp == brute.expiry(txns)


@SETTINGS
@given(rows=st.lists(txn, min_size=1, max_size=25), day=st.integers(0, 30))
def test_latest_vector_equals_brute_force(spark, rows, day):
    txns, flagged = _build(spark, rows)
    as_of = T0 + dt.timedelta(days=day, hours=7)
    got = {r.customer_id: (r.timestamp_ms, _vec(r)) for r in R.latest_features_at(flagged, as_of).collect()}
    assert got == brute.latest(txns, to_millis(as_of))


@SETTINGS
@given(rows=st.lists(txn, min_size=1, max_size=25))
def test_enrichment_keeps_one_row_per_transaction(spark, rows):
    txns, flagged = _build(spark, rows)
    assert flagged.count() == len(txns) == flagged.select("txn_id").distinct().count()


def test_results_ignore_partitioning(spark, sf001):
    from creditpulse.plans import transactions as PT
    from oracle import spark_rows
    base = spark_rows(PT.rolling_features(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = spark_rows(PT.rolling_features(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


@SETTINGS
@given(rows=st.lists(txn, min_size=1, max_size=25), bucket_h=st.sampled_from([1, 24, 24 * 30]), busy_rows=st.sampled_from([0, 4]))
def test_busy_customers_split_by_time_equal_brute_force(spark, rows, bucket_h, busy_rows):
    txns, flagged = _build(spark, rows)
    spec = RollingSpec(bucket_ms=bucket_h * 3_600_000, busy_rows=busy_rows)
    assert {r.txn_id: _vec(r) for r in R.rolling_features(flagged, spec).collect()} == brute.rolling(txns)
    exp = [((r.customer_id, r.timestamp_ms), _vec(r)) for r in R.expiry_features(flagged, spec).collect()]
    assert dict(exp) == brute.expiry(txns) and len(exp) == len(dict(exp))


def test_daily_panel_adds_up_changes_instead_of_joining_a_grid(spark):
    _, flagged = _build(spark, [{"customer_id": c, "ms": ms, "amount": Decimal(1), "direction": "debit", "status": "success",
                                 "mcc": "5812", "txn_type": "UPI"} for c in "AX" for ms in (0, 1)])
    rows = spark.createDataFrame(flagged.collect(), flagged.schema)
    panel = R.daily_feature_panel(rows, spark.createDataFrame([("A",), ("B",), ("B",)], "customer_id string"),
                                  T0.date() - dt.timedelta(1), T0.date() + dt.timedelta(9))
    assert "Join" not in formatted_plan(panel)
    got = {c: [r.total_txn_count_7d for r in panel.filter(panel.customer_id == c).orderBy("snapshot_date").collect()] for c in "ABX"}
    assert got == {"A": [0, 1, 2, 2, 2, 2, 2, 2, 2, 0, 0], "B": [0] * 11, "X": []}
