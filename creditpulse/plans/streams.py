"""Table-folder entry points that run a streaming job over a table to its end and read its sink.

The tables are replayed as file streams; each call runs in a fresh folder
under the session's checkpoint folder.  On a live topic the same jobs take
``streaming.common.kafka_stream`` as their source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditpulse.streaming import jobs as SJ
from creditpulse.streaming.common import table_stream, work_dir
from creditpulse.sources.tables import Tables


def _features(spark: SparkSession, base_dir: str, alerts: bool = False) -> str:
    out = work_dir(spark, "features")
    t = Tables(spark, base_dir)
    SJ.feature_engineering(table_stream(spark, base_dir, "txn_messages"), t.merchant_risk, t.customers, out,
                           SJ.FeatureStreamSpec(watermark_delay=SJ.REPLAY_WATERMARK_DELAY, alerts=alerts))
    return out


def stream_enriched_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse and enrich the topic as a stream; the sink holds each txn_id once, rejects apart."""
    out = work_dir(spark, "enriched")
    SJ.enriched_transactions(table_stream(spark, base_dir, "txn_messages"), Tables(spark, base_dir).merchant_risk,
                             out)
    return SJ.read_enriched(spark, out)


def stream_rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """A vector per transaction over its last seven days, sent again when a late arrival changes it."""
    return SJ.read_event_vectors(spark, _features(spark, base_dir))


def stream_feature_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors as transactions leave the window, emitted once the watermark reaches that time."""
    return SJ.read_expiry_vectors(spark, _features(spark, base_dir))


def stream_online_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The online store of settled vectors, newest time winning, exported as hashes."""
    return SJ.store_hashes(spark, _features(spark, base_dir))


def stream_score_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored vector scored with the batch formula; newest vector per customer."""
    return SJ.read_scores(spark, _features(spark, base_dir))


def stream_tier_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """An alert for every change of a customer's risk tier, as transactions arrive or leave the window."""
    return SJ.read_alerts(spark, _features(spark, base_dir, alerts=True))


def stream_feature_engineering(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main job end to end; its result is the online store of settled vectors."""
    return SJ.read_store(spark, _features(spark, base_dir))


def stream_account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running balance per account from the transaction stream; the final state per account."""
    out = work_dir(spark, "balances")
    accounts = Tables(spark, base_dir).accounts
    SJ.account_balances(table_stream(spark, base_dir, "txn_messages"), accounts, out)
    return SJ.read_account_state(spark, out, accounts)


def stream_cdc_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer table kept from the change-log stream by upsert and delete."""
    out = work_dir(spark, "cdc")
    SJ.cdc_current_state(table_stream(spark, base_dir, "cdc_messages"), out)
    return SJ.read_cdc_state(spark, out)


def stream_customers_created_30s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net creations per 30-second event-time window, 5-second watermark, append mode."""
    out = work_dir(spark, "created")
    SJ.customers_created_30s(table_stream(spark, base_dir, "cdc_messages"), out)
    return SJ.read_created_windows(spark, out)


def stream_customers_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signups per processing-time minute from a stream of new customers."""
    out = work_dir(spark, "per-minute")
    SJ.customers_per_minute(table_stream(spark, base_dir, "app_customers"), out)
    return SJ.read_minutes(spark, out)


def stream_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word totals over a stream of document files."""
    out = work_dir(spark, "words")
    SJ.word_count(table_stream(spark, base_dir, "documents"), out)
    return SJ.read_word_totals(spark, out)


def stream_route_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbox rows relayed to topic folders continuously, each event once."""
    out = work_dir(spark, "outbox")
    SJ.route_outbox(table_stream(spark, base_dir, "outbox"), out)
    return SJ.read_routed(spark, out)


