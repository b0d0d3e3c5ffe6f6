"""Hand-worked cases: window edges, rounding, NULLs, thresholds."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import DAY, MS, T0, customers, merchant_risk, messages, txn_json
from creditpulse.functions import scoring as S
from creditpulse.functions.timecols import to_millis
from creditpulse.operators import rolling as R
from creditpulse.operators import transactions as TX
from creditpulse.config import RollingSpec

GOLDEN = [
    # txn, offset, amount, direction, status, mcc, type
    ("t1", dt.timedelta(0), "100.00", "debit", "success", "5812", "UPI"),
    ("t2", 1 * DAY, "2000.00", "debit", "success", "6011", "ATM"),
    ("t3", 2 * DAY, "500.00", "debit", "success", "6051", "Card"),
    ("t4", 3 * DAY, "300.00", "debit", "failed", "4900", "auto_debit"),
    ("t5", 4 * DAY, "5000.00", "credit", "success", "0000", "NEFT"),
    ("t6", 5 * DAY, "50.03", "debit", "success", "7801", "UPI"),
    ("t7", 7 * DAY, "10.00", "debit", "success", "6012", "Card"),
    ("t8", 7 * DAY + MS, "20.00", "debit", "success", None, "ATM"),
]
EXPECTED_ROLLING = {
    "t1": ("100.00", 0, 0, "0.00", 0, 1, "100.00"),
    "t2": ("100.00", 1, 0, "0.00", 0, 2, "1050.00"),
    "t3": ("100.00", 1, 1, "0.90", 0, 3, "866.67"),
    "t4": ("100.00", 1, 1, "0.90", 1, 4, "725.00"),
    "t5": ("100.00", 1, 1, "0.90", 1, 5, "1580.00"),
    "t6": ("100.00", 1, 2, "1.82", 1, 6, "1325.01"),
    "t7": ("100.00", 1, 3, "2.47", 1, 7, "1137.15"),
    "t8": ("0.00", 2, 3, "2.47", 1, 7, "1125.72"),
}


def _flagged(spark, rows=GOLDEN, start=T0):
    values = [txn_json(t, "C1", start + off, amt, direction=d, status=s, mcc=m, txn_type=ty)
              for t, off, amt, d, s, m, ty in rows]
    return TX.flagged_transactions(messages(spark, values), merchant_risk(spark))


def _vec(row):
    return (str(row.discretionary_spend_7d), row.atm_withdrawals_count_7d, row.lending_app_txn_count_7d,
            str(row.weighted_lending_risk_7d), row.failed_autodebits_count_7d, row.total_txn_count_7d,
            str(row.avg_txn_amount_7d))


@pytest.mark.parametrize("bucket_ms", [3_600_000, 1, 86_400_000 * 30])
def test_rolling_golden_vectors(spark, bucket_ms):
    got = {r.txn_id: _vec(r) for r in R.rolling_features(_flagged(spark), RollingSpec(bucket_ms=bucket_ms)).collect()}
    assert got == EXPECTED_ROLLING


def test_expiry_golden_vectors(spark):
    rows = {r.timestamp_ms: _vec(r) for r in R.expiry_features(_flagged(spark)).collect()}
    base = to_millis(T0)
    assert rows[base + to_millis(T0 + 7 * DAY) - base] == ("0.00", 1, 3, "2.47", 1, 6, "1310.01")
    assert rows[to_millis(T0 + 8 * DAY)] == ("0.00", 1, 3, "2.47", 1, 6, "980.01")
    assert rows[to_millis(T0 + 14 * DAY + MS)] == ("0.00", 0, 0, "0.00", 0, 0, "0.00")
    assert len(rows) == 8


def test_unknown_and_null_codes_get_default_risk(spark):
    f = _flagged(spark).filter(F.col("txn_id").isin("t5", "t8")).collect()
    assert {(r.merchant_risk_score, r.merchant_risk_category) for r in f} == {(Decimal("0.50"), "medium")}


def test_same_millisecond_transactions_count_each_other(spark):
    rows = [("a", dt.timedelta(0), "10.00", "debit", "success", "5812", "UPI"),
            ("b", dt.timedelta(0), "30.00", "debit", "success", "5812", "UPI")]
    got = {r.txn_id: _vec(r) for r in R.rolling_features(_flagged(spark, rows)).collect()}
    assert got["a"] == got["b"] == ("40.00", 0, 0, "0.00", 0, 2, "20.00")


@pytest.mark.parametrize("risk,atm,failed,delay,p,score,tier", [
    (None, None, None, None, 0.1, 795, "stable"),
    (0, 0, 0, 0, 0.1, 795, "stable"),
    (0.90, 1, 1, 0, 0.455, 599, "stable"),
    (0, 0, 2, 0, 0.5, 575, "watch"),
    (0, 0, 3, 0, 0.7000000000000001, 464, "critical"),
    (1.82, 2, 1, 3, 0.763, 430, "critical"),
    (0, 0, 0, 18, 1.0, 300, "critical"),
])
def test_score_grid(spark, risk, atm, failed, delay, p, score, tier):
    r = None if risk is None else float(risk)
    df = spark.createDataFrame([(r, atm, failed, delay)], "r double, a bigint, f bigint, d int")
    row = df.select(S.risk_probability("r", "a", "f", "d").alias("p")).select(
        "p", S.credit_score("p").alias("s"), S.risk_tier("p").alias("t")).first()
    assert row.p == pytest.approx(p, abs=1e-12) and row.s == score and row.t == tier
    if p == 0.7000000000000001:
        assert row.p == p


def test_salary_delay(spark):
    df = spark.createDataFrame([(10,), (15,), (28,), (None,)], "d int")
    got = [r[0] for r in df.select(S.salary_delay_days(F.lit(15), "d")).collect()]
    assert got == [5, 0, 0, None]


def test_timestamp_forms_floor_to_microseconds(spark):
    values = [txn_json("n", "C1", "1704067200.123999999", "1.00"),
              txn_json("i", "C1", '"2024-01-01T00:00:00.123999Z"', "1.00"),
              txn_json("z", "C1", '"2024-01-01T05:30:00.123999+05:30"', "1.00")]
    rows = TX.parse_transactions(messages(spark, values)).select(
        "txn_id", F.unix_millis("txn_timestamp").alias("timestamp_ms"), "txn_timestamp").collect()
    assert {r.timestamp_ms for r in rows} == {1704067200123}
    assert {r.txn_timestamp.microsecond for r in rows} == {123999}


def test_rejects_take_the_first_reason(spark):
    values = [
        None,
        '{"txn_id": "x", "customer_id": ',  # truncated on purpose
        "[1, 2]",
        txn_json(None, "C1", T0, "1.00"),
        txn_json("a", None, T0, "1.00"),
        txn_json("b", "C1", T0, "null"),
        txn_json("c", "C1", T0, '"twelve"'),
        txn_json("d", "C1", '"2024-01-01 00:00:00"', "1.00"),
        txn_json("e", "C1", "null", "1.00"),
        txn_json("ok", "C1", T0, '"12.345"', surprise_field=1),
    ]
    m = messages(spark, values)
    rejected = {r.msg_offset: r.reason for r in TX.rejected_transactions(m).collect()}
    assert rejected == {0: "malformed", 1: "malformed", 2: "malformed", 3: "missing_txn_id",
                        4: "missing_customer_id", 5: "missing_amount", 6: "missing_amount",
                        7: "missing_timestamp", 8: "missing_timestamp"}
    ok = TX.parse_transactions(m).collect()
    assert [(r.txn_id, r.amount) for r in ok] == [("ok", Decimal("12.35"))]


def test_redelivered_copy_counts_once_and_earliest_wins(spark):
    values = [txn_json("a", "C1", T0, "1.00"), txn_json("a", "C1", T0, "9.00"), txn_json("b", "C1", T0, "2.00")]
    m = messages(spark, values)
    got = {r.txn_id: r.amount for r in TX.parse_transactions(m).collect()}
    assert got == {"a": Decimal("1.00"), "b": Decimal("2.00")}
    assert TX.rejected_transactions(m).count() == 0


def test_snapshot_gives_zeros_to_idle_customers(spark):
    f = _flagged(spark)
    cust = customers(spark, [("C1", 10), ("C2", None)])
    rows = {r.customer_id: _vec(r) for r in R.feature_snapshot(f, cust, T0 + 7 * DAY + MS).collect()}
    assert rows["C1"] == ("0.00", 2, 3, "2.47", 1, 7, "1125.72")
    assert rows["C2"] == ("0.00", 0, 0, "0.00", 0, 0, "0.00")


def test_latest_vector_prefers_expiry_at_equal_time(spark):
    f = _flagged(spark)
    latest = R.latest_features(R.rolling_features(f), R.expiry_features(f), T0 + 7 * DAY).first()
    assert latest.timestamp_ms == to_millis(T0 + 7 * DAY)
    assert _vec(latest) == ("0.00", 1, 3, "2.47", 1, 6, "1310.01")


def test_cdc_signs_windows_and_state(spark):
    from creditpulse.operators import cdc as C
    from creditpulse.schemas import TABLES

    def img(i, email="x@example.test", at="2024-01-01T00:00:00Z"):
        return {"id": i, "name": f"n{i}", "email": email, "created_at": at, "updated_at": at}

    def env(op, lsn, before=None, after=None):
        return json.dumps({"before": before, "after": after, "source": {"lsn": lsn}, "op": op, "ts_ms": 0})

    made = [img(1, at="2024-01-01T00:00:00Z"), img(2, at="2024-01-01T00:00:29.999Z"), img(3, at="2024-01-01T00:00:30Z")]
    values = [env("c", 10, after=made[0]), env("c", 20, after=made[1]), env("c", 30, after=made[2]),
              env("u", 40, before=made[0], after=dict(made[0], email="new@example.test")),
              env("d", 50, before=made[1]), None, "not json", env("c", 10, after=made[0])]
    rows = [(0, i, '{"id":0}', v, T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, TABLES["cdc_messages"])
    windows = {r.window_start.second: r.customers_created
               for r in C.customers_created_30s(C.decode_cdc(msgs)).collect()}
    assert windows == {0: 1, 30: 1}
    state = {r.id: r.email for r in C.cdc_current_state(msgs).collect()}
    assert state == {1: "new@example.test", 3: "x@example.test"}


def test_word_count_tokenizer_cases(spark):
    from creditpulse.operators.words import word_count
    lines = spark.createDataFrame([("Café a_b, X-1",), (None,), ("café CAFÉ",)], "text string")
    got = {r.word: r["count"] for r in word_count(lines).collect()}
    assert got == {"caf": 3, "a_b": 1, "x": 1, "1": 1}


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from creditpulse.plans import features as PF
    from creditpulse.plans import transactions as PT
    from oracle import spark_rows
    queries = [PT.daily_category_spend, PF.utility_payment_avg_delay, PF.nightly_batch_features,
               PT.risk_tier_as_of]
    utc = [spark_rows(q(spark, sf001)) for q in queries]
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = [spark_rows(q(spark, sf001)) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
