"""Table-folder entry points for the change log, the customer app, its outbox and the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditpulse.operators import app as A
from creditpulse.operators import cdc as C
from creditpulse.operators import lookup as L
from creditpulse.sources.tables import Tables


def decode_cdc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-log records as signed row images, each change once."""
    return C.decode_cdc(Tables(spark, base_dir).cdc_messages)


def cdc_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer table the change log describes."""
    return C.cdc_current_state(Tables(spark, base_dir).cdc_messages)


def customer_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each app customer with the time it was valid, for audits and as-of joins."""
    return C.customer_version_history(Tables(spark, base_dir).cdc_messages)


def customers_created_30s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net created customers per 30-second window of creation time."""
    return C.customers_created_30s(C.decode_cdc(Tables(spark, base_dir).cdc_messages))


def customers_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """App signups per one-minute window, keyed by the window start in ms."""
    return C.customers_per_minute(Tables(spark, base_dir).app_customers, "created_at")


def _requests(t: Tables) -> DataFrame:
    return A.accepted_email_requests(t.app_customers, t.email_changes)


def apply_email_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app's customer table after the winning email change per customer."""
    t = Tables(spark, base_dir)
    return A.apply_email_updates(t.app_customers, _requests(t))


def outbox_updated(spark: SparkSession, base_dir: str) -> DataFrame:
    """One CustomerUpdated outbox event per accepted email change request."""
    return A.outbox_updated(_requests(Tables(spark, base_dir)))


def outbox_created(spark: SparkSession, base_dir: str) -> DataFrame:
    """One CustomerCreated outbox event per app customer."""
    return A.outbox_created(Tables(spark, base_dir).app_customers)


def route_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbox rows as messages of per-aggregate topics keyed by aggregate id."""
    return A.route_outbox(Tables(spark, base_dir).outbox)


def upsert_merchant_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merchant lookup after its change feed, last change per code winning."""
    t = Tables(spark, base_dir)
    return L.upsert_merchant_risk(t.merchant_risk, t.merchant_risk_updates)


def seed_merchant_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merchant lookup with new codes inserted, existing codes untouched."""
    t = Tables(spark, base_dir)
    return L.seed_merchant_risk(t.merchant_risk, t.merchant_risk_updates)
