"""Physical plans: broadcast lookup, no Python in batch plans, pushed filters, pruned scans."""

import pytest

from creditpulse.operators import rolling as R
from creditpulse.plans import changes, features, transactions
from plan_text import formatted_plan


plan = formatted_plan


def test_merchant_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(transactions.enrich_merchant_risk(spark, sf001))


def test_rolling_windows_use_no_sliding_frame(spark, sf001):
    text = plan(transactions.rolling_features(spark, sf001))
    assert "604800000 PRECEDING" not in text.replace("-604800000", "")
    assert "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW" in text or "unboundedpreceding$(), currentrow$()" in text


def _scan(text: str, table: str) -> str:
    """The formatted block of the scan of one table."""
    blocks = text.split("\n\n")
    return next(b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b)


def test_scans_read_only_needed_columns(spark, sf001):
    topic = _scan(plan(transactions.feature_snapshot(spark, sf001)), "txn_messages")
    assert "msg_key" not in topic
    customers = _scan(plan(features.lookup_online_features(spark, sf001)), "customers")
    assert "ReadSchema: struct<customer_id:string>" in customers


def test_rolling_window_is_split_by_customer_and_time_bucket(spark, sf001):
    import re
    text = plan(transactions.rolling_features(spark, sf001))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    window_keys = [k for k in keys if "_bucket" in k]
    assert window_keys and all(k.startswith("customer_id") for k in window_keys)
    # The only exchange on the customer alone carries the per-bucket totals (one row per bucket).
    alone = [k for k in keys if re.fullmatch(r"customer_id#\d+, \d+", k)]
    assert len(alone) <= 1


def test_late_corrections_compute_the_windows_once(spark, sf001):
    import re
    f = transactions.flagged(spark, sf001)
    late = f.select("txn_id").limit(5)

    def windows(df):
        return len(re.findall(r"\bWindow \(\d+\)", plan(df)))

    assert windows(R.late_corrections(f, late)) == windows(R.rolling_features(f)) > 0


def test_records_are_shuffled_before_they_are_sorted(spark, sf001):
    tree = plan(transactions.parse_transactions(spark, sf001)).split("\n\n")[0].splitlines()
    shuffles = [i for i, line in enumerate(tree) if "Exchange" in line]
    assert len(shuffles) == 1
    assert not any("Sort" in line for line in tree[shuffles[0]:])
