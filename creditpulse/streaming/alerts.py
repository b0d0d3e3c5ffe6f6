"""Alerts on changes of a customer's risk tier, published with each micro-batch and corrected when it turns out otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.config import ROLLING
from creditpulse.operators.common import reusable
from creditpulse.operators.cumulative import with_previous
from creditpulse.streaming.common import BatchSink, keep_newest, newest_per_key

ALERT_FIELDS = ("from_tier", "to_tier", "risk_probability")
TIER_STATE = ("customer_id string, tier string, "
              "open array<struct<timestamp_ms: bigint, from_tier: string, to_tier: string, risk_probability: double>>")


def publish_alerts(scored: DataFrame, alerts: BatchSink, tiers: BatchSink, batch_id: int, settled_ms: int) -> None:
    """Compare the tiers in ``scored`` in time order and write the alerts that are new, changed or withdrawn.

    ``scored`` holds every scored vector from the last watermark on, one per
    time, of the customers the micro-batch touches.  ``tiers`` keeps per
    customer the tier before the watermark ``settled_ms`` and the alerts sent
    since, which later transactions may still disprove.  A customer starts out
    as stable.
    """
    spark = scored.sparkSession
    known = newest_per_key(tiers.read(before=batch_id), ["customer_id"], []) if batch_id else spark.createDataFrame([], TIER_STATE)
    in_order = with_previous(scored.withColumn("bucket", F.floor(F.col("timestamp_ms") / F.lit(ROLLING.bucket_ms))),
                             "customer_id", "bucket", "timestamp_ms", ["risk_tier"])
    steps = reusable(in_order.join(known, "customer_id", "left").select(
        "customer_id", "timestamp_ms", F.coalesce("previous.risk_tier", "tier", F.lit("stable")).alias("from_tier"),
        F.col("risk_tier").alias("to_tier"), "risk_probability", "tier"))

    sent = known.join(steps.select("customer_id"), "customer_id", "left_semi").select("customer_id", F.explode("open").alias("o")).select(
        "customer_id", "o.timestamp_ms", F.struct(*[f"o.{c}" for c in ALERT_FIELDS]).alias("sent"))
    due = steps.filter("from_tier <> to_tier").select("customer_id", "timestamp_ms", F.struct(*ALERT_FIELDS).alias("due"))
    news = due.join(sent, ["customer_id", "timestamp_ms"], "full").filter(~F.col("due").eqNullSafe(F.col("sent")))
    alert = F.coalesce("due", "sent")
    alerts.write(news.select("customer_id", "timestamp_ms", *[alert[c].alias(c) for c in ALERT_FIELDS],
                             F.col("due").isNull().alias("withdrawn")), batch_id)

    settled = F.when(F.col("timestamp_ms") < F.lit(settled_ms), F.col("timestamp_ms"))
    still_open = F.when(settled.isNull() & (F.col("from_tier") != F.col("to_tier")), F.struct("timestamp_ms", *ALERT_FIELDS))
    tiers.write(steps.groupBy("customer_id").agg(
        F.coalesce(F.max_by(F.when(settled.isNotNull(), F.col("to_tier")), settled), F.first("tier")).alias("tier"),
        F.collect_list(still_open).alias("open")), batch_id)
    tiers.fold(batch_id, keep_newest(["customer_id"], []))


def standing_alerts(alerts: BatchSink) -> DataFrame:
    """The alerts that were not withdrawn, as last corrected."""
    last = alerts.newest(["customer_id", "timestamp_ms"], [])
    return last.filter(~F.col("withdrawn")).select("customer_id", F.timestamp_millis("timestamp_ms").alias("changed_at"), *ALERT_FIELDS)
