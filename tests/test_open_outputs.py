"""Queries whose output is partly open: checked by round trip and by the properties that are fixed."""

import json
import re

from pyspark.sql import functions as F

from creditpulse.operators import store as ST
from creditpulse.operators import transactions as TX
from creditpulse.plans import changes as PC
from creditpulse.plans import checks as PK
from creditpulse.plans import features as PF
from creditpulse.plans import transactions as PT
from creditpulse.schemas import TABLES
from creditpulse.sources.tables import Tables
from oracle import spark_rows

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_keyed_json_messages_decode_back_to_the_same_rows(spark, sf001):
    published = PT.keyed_json_messages(spark, sf001)
    assert published.filter(F.col("topic") != "transactions").count() == 0
    again = published.select(F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
                             F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                             F.current_timestamp().alias("msg_timestamp"))
    again = spark.createDataFrame(again.rdd, TABLES["txn_messages"])
    assert TX.rejected_transactions(again).count() == 0
    assert spark_rows(TX.parse_transactions(again)) == spark_rows(PT.parse_transactions(spark, sf001))
    keys = published.join(PT.parse_transactions(spark, sf001), F.col("key") == F.col("customer_id"), "left_anti")
    assert keys.count() == 0


def test_outbox_created_events(spark, sf001):
    events = PC.outbox_created(spark, sf001)
    customers = {r.id: r for r in Tables(spark, sf001).app_customers.collect()}
    rows = events.collect()
    assert len(rows) == len(customers) == len({r.id for r in rows})
    for r in rows:
        assert UUID.match(r.id) and r.aggregatetype == "Customer" and r.type == "CustomerCreated"
        c = customers[int(r.aggregateid)]
        payload = json.loads(r.payload)
        assert payload["id"] == c.id and payload["name"] == c.name and payload["email"] == c.email
        assert spark.createDataFrame([(payload["created_at"],)], "t string").select(
            F.col("t").cast("timestamp")).first()[0] == c.created_at
        assert r.created_at == c.created_at
    assert spark_rows(PC.outbox_created(spark, sf001)) == spark_rows(events)


def test_outbox_updated_events(spark, sf001):
    events = PC.outbox_updated(spark, sf001).collect()
    assert len(events) == len({e.change_id for e in events}) == len({e.id for e in events})
    known = {r.id for r in Tables(spark, sf001).app_customers.collect()}
    changes = {r.change_id: r for r in Tables(spark, sf001).email_changes.collect()}
    for e in events:
        c = changes[e.change_id]
        payload = json.loads(e.payload)
        assert UUID.match(e.id) and e.type == "CustomerUpdated" and e.aggregatetype == "Customer"
        assert payload["id"] == c.customer_id == int(e.aggregateid) and c.customer_id in known
        assert payload["email"] == c.email and e.created_at == c.requested_at
    expected = {k for k, c in changes.items() if c.email is not None and c.customer_id in known}
    assert {e.change_id for e in events} == expected


def test_preview_rows_are_unchanged_customer_rows(spark, sf001):
    customers = spark_rows(Tables(spark, sf001).customers)
    for n in (0, 5, 10_000):
        shown = spark_rows(PK.preview_rows(spark, sf001, n))
        assert len(shown) == min(n, len(customers)) == len(set(shown))
        assert set(shown) <= set(customers)


def test_score_all_customers_echoes_its_features(spark, sf001):
    scores = PF.score_all_customers(spark, sf001)
    lookup = PF.lookup_online_features(spark, sf001)
    joined = scores.join(lookup, "customer_id")
    assert joined.count() == scores.count() == lookup.count()
    bad = joined.filter(~F.col("features_used.failed_autodebits_count_7d").eqNullSafe(F.col("failed_autodebits_count_7d")))
    assert bad.count() == 0
    tiers = {r.risk_tier for r in scores.collect()}
    assert tiers <= {"stable", "watch", "critical"}


def test_select_features_by_reference(spark, sf001):
    store = PF.materialize_incremental(spark, sf001)
    picked = ST.select_features(store, ["streaming:atm_withdrawals_count_7d", "batch:salary_delay_days"])
    assert picked.columns == ["customer_id", "atm_withdrawals_count_7d", "salary_delay_days"]
    assert picked.count() == store.select("customer_id").distinct().count()
    assert len(ST.service_refs()) == 11


def test_routed_payloads_expand_to_typed_fields(spark, sf001):
    from creditpulse.operators.app import expand_outbox_payload
    expanded = expand_outbox_payload(PC.route_outbox(spark, sf001))
    created = expanded.filter(F.col("event_type") == "CustomerCreated")
    assert created.filter(F.col("payload.id").isNull() | (F.col("payload.id").cast("string") != F.col("key"))).count() == 0
    assert expanded.count() == PC.route_outbox(spark, sf001).count()
