"""The customer app's update path and its outbox events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Instants in event payloads keep microseconds and name their zone.
PAYLOAD_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
OUTBOX_COLUMNS = ("id", "aggregatetype", "aggregateid", "type", "payload", "created_at")


def stable_uuid(*parts: Column) -> Column:
    """A name-based UUID string from the given columns: the same input gives the same id on a rerun."""
    h = F.sha2(F.concat_ws("\u001f", *[p.cast("string") for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12))


def accepted_email_requests(app_customers: DataFrame, email_changes: DataFrame) -> DataFrame:
    """Requests that are applied or overridden: one per change_id, non-NULL email, known customer."""
    requests = (email_changes.filter(F.col("email").isNotNull())
                .groupBy("change_id")
                .agg(F.min_by(F.struct("customer_id", "email", "requested_at"),
                              F.struct("customer_id", "email", "requested_at")).alias("_r"))
                .select("change_id", "_r.customer_id", "_r.email", "_r.requested_at"))
    known = app_customers.select(F.col("id").alias("customer_id"))
    return requests.join(known, "customer_id", "left_semi")


def apply_email_updates(app_customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Each customer's winning request (latest requested_at, then change_id) sets email and updated_at."""
    winners = (requests.groupBy("customer_id")
               .agg(F.max_by(F.struct("email", "requested_at"), F.struct("requested_at", "change_id")).alias("_w"))
               .select(F.col("customer_id").alias("id"), F.col("_w.email").alias("_email"),
                       F.col("_w.requested_at").alias("_at")))
    joined = app_customers.join(winners, "id", "left")
    changed = F.col("_at").isNotNull()
    return joined.select("id", "name", F.when(changed, F.col("_email")).otherwise(F.col("email")).alias("email"),
                         "created_at", F.when(changed, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"),
                         changed.alias("changed"))


def outbox_updated(requests: DataFrame) -> DataFrame:
    """One CustomerUpdated event per accepted request, payload {id, email, updated_at}."""
    payload = F.to_json(F.struct(F.col("customer_id").alias("id"), "email",
                                 F.col("requested_at").alias("updated_at")), PAYLOAD_JSON_OPTIONS)
    return requests.select(
        "change_id",
        stable_uuid(F.lit("CustomerUpdated"), F.col("change_id")).alias("id"),
        F.lit("Customer").alias("aggregatetype"), F.col("customer_id").cast("string").alias("aggregateid"),
        F.lit("CustomerUpdated").alias("type"), payload.alias("payload"), F.col("requested_at").alias("created_at"))


def outbox_created(app_customers: DataFrame) -> DataFrame:
    """One CustomerCreated event per customer, payload {id, name, email, created_at}."""
    payload = F.to_json(F.struct("id", "name", "email", "created_at"), PAYLOAD_JSON_OPTIONS)
    return app_customers.select(
        stable_uuid(F.lit("CustomerCreated"), F.col("id")).alias("id"),
        F.lit("Customer").alias("aggregatetype"), F.col("id").cast("string").alias("aggregateid"),
        F.lit("CustomerCreated").alias("type"), payload.alias("payload"), "created_at")


ROUTED_COLUMNS = ("event_id", "topic", "key", "event_type", "value", "created_at")


def route_outbox(outbox: DataFrame, prefix: str = "outbox.event.") -> DataFrame:
    """Outbox rows as topic messages: topic per aggregate type, keyed by aggregate id."""
    return outbox.select(F.col("id").alias("event_id"), F.concat(F.lit(prefix), F.col("aggregatetype")).alias("topic"),
                         F.col("aggregateid").alias("key"), F.col("type").alias("event_type"),
                         F.col("payload").alias("value"), "created_at")


# Payload fields of the customer events; AccountOpened payloads keep their text only.
CUSTOMER_PAYLOAD = "id bigint, name string, email string, created_at string, updated_at string"


def expand_outbox_payload(routed: DataFrame) -> DataFrame:
    """Routed messages with the JSON payload parsed into a typed ``payload`` struct (declared schema)."""
    return routed.withColumn("payload", F.from_json("value", CUSTOMER_PAYLOAD))
