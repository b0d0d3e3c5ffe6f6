"""Records that look almost right; every value here is made up for the test."""

import datetime as dt
import json

import pytest

from creditpulse.operators import cdc as C
from creditpulse.operators import scores as SC
from creditpulse.operators import transactions as TX

GOOD = {"txn_id": "t1", "customer_id": "c1", "amount": "12.50", "txn_timestamp": 1704067200.5}


@pytest.mark.parametrize(("value", "reason"), [
    (json.dumps(GOOD), None),
    (f" {json.dumps(GOOD)} ", None),
    ("", "malformed"), ("  ", "malformed"), ("null", "malformed"), ("[1]", "malformed"), (None, "malformed"),
    (json.dumps(GOOD) + " tail", "malformed"), (json.dumps(GOOD) + json.dumps(GOOD), "malformed"),
    (json.dumps(GOOD) + "," + json.dumps(GOOD), "malformed"),
    (json.dumps(GOOD) + "]", "malformed"), (json.dumps(GOOD) + "] x", "malformed"), (json.dumps(GOOD) + ', {"_end": "1"}] x', "malformed"),
    (json.dumps(GOOD | {"txn_id": 7}), "missing_txn_id"), (json.dumps(GOOD | {"txn_id": {"a": 1}}), "missing_txn_id"),
    (json.dumps(GOOD | {"customer_id": 7}), "missing_customer_id"),
    (json.dumps(GOOD | {"amount": True}), "missing_amount"),
    (json.dumps(GOOD | {"txn_timestamp": True}), "missing_timestamp"),
])
def test_transactions_are_accepted_strictly(spark, value, reason):
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(0, 1, now, value)], "msg_partition int, msg_offset long, msg_timestamp timestamp, msg_value string")
    assert TX.decode_messages(rows).first().reason == reason


def test_changes_are_accepted_strictly(spark):
    after = {"id": 1, "name": "n", "email": "e"}
    good = {"op": "c", "after": after, "source": {"lsn": 5}, "ts_ms": "soon"}
    values = [json.dumps(good), json.dumps(good | {"source": {"lsn": "5"}}), json.dumps(good | {"source": {"lsn": True}}),
              json.dumps(good) + " tail", json.dumps(good) + "]", json.dumps(good | {"op": "x"})]
    rows = spark.createDataFrame([(0, k, v) for k, v in enumerate(values)], "msg_partition int, msg_offset long, msg_value string")
    assert [r.msg_offset for r in C.change_records(rows).collect()] == [0]


def test_only_customers_who_became_critical_get_an_intervention(spark):
    before = spark.createDataFrame([("a", "critical"), ("b", "watch"), ("c", "watch")], "customer_id string, risk_tier string")
    now = spark.createDataFrame([("a", "critical", .9, "sms"), ("b", "critical", .71235, None), ("c", "watch", .4, "sms")],
                                "customer_id string, risk_tier string, risk_probability double, preferred_channel string")
    as_of = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)
    rows = SC.new_interventions(before, now, as_of).collect()
    assert [(r.customer_id, str(r.risk_score_at_trigger), r.channel, r.status) for r in rows] == [("b", "0.7124", "app", "sent")]
    assert rows == SC.new_interventions(before, now, as_of).collect()
