"""From raw transaction-topic records to accepted, enriched and flagged transactions.

Every transaction job starts here.  A record is accepted when its value is a
JSON object with a txn_id, a customer_id, a numeric amount and a parsable
txn_timestamp; the rest go to a quarantine with the first reason that applies.
Accepted records are reduced to one row per txn_id, the earliest by
(msg_timestamp, msg_partition, msg_offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.config import ENRICH, FLAGS, EnrichDefaults, FlagRules
from creditpulse.functions import predicates as P
from creditpulse.functions.jsontext import json_object, json_type
from creditpulse.functions.timecols import epoch_millis, epoch_seconds_to_timestamp, iso_instant
from creditpulse.schemas import MONEY, TRANSACTION_COLUMNS, TXN_WIRE
from creditpulse.operators.common import reusable

MESSAGE_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")
REJECT_REASONS = ("malformed", "missing_txn_id", "missing_customer_id", "missing_amount",
                  "missing_timestamp")


def _typed_id(v: Column) -> Column:
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _typed_amount(v: Column) -> Column:
    raw = F.when(json_type(v) != "BOOLEAN", F.try_variant_get(v, "$", "decimal(38,9)"))
    return F.round(raw, 2).try_cast(MONEY)


def _typed_timestamp(v: Column) -> Column:
    numeric = F.when(json_type(v) != "BOOLEAN", F.try_variant_get(v, "$", "decimal(21,9)"))
    text = F.try_variant_get(v, "$", "string")
    return F.when(numeric.isNotNull(), epoch_seconds_to_timestamp(numeric)).otherwise(iso_instant(text))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse every record once with the declared wire schema and classify it.

    Output: the message position, the raw value, the 14 typed transaction
    fields and ``reason`` (NULL when accepted).
    """
    w = messages.select(*MESSAGE_ORDER, "msg_value", json_object("msg_value", TXN_WIRE).alias("w"))
    typed_by = {"txn_id": _typed_id, "customer_id": _typed_id, "amount": _typed_amount, "txn_timestamp": _typed_timestamp}
    typed = w.select(*MESSAGE_ORDER, "msg_value", F.col("w").isNull().alias("_malformed"),
                     *[typed_by.get(c, lambda v: v)(F.col(f"w.{c}")).alias(c) for c in TRANSACTION_COLUMNS])
    reason = (F.when(F.col("_malformed"), F.lit("malformed"))
              .when(F.col("txn_id").isNull(), F.lit("missing_txn_id"))
              .when(F.col("customer_id").isNull(), F.lit("missing_customer_id"))
              .when(F.col("amount").isNull(), F.lit("missing_amount"))
              .when(F.col("txn_timestamp").isNull(), F.lit("missing_timestamp")))
    return typed.withColumn("reason", reason).drop("_malformed")


def dedupe_first_delivery(accepted: DataFrame) -> DataFrame:
    """One row per txn_id: the copy with the smallest (msg_timestamp, msg_partition, msg_offset).

    A ``row_number() = 1`` window; unused columns are pruned below it, so a
    query that needs a few columns shuffles only those.  The records are
    shuffled before they are sorted: otherwise each reading task would sort
    its whole part of the topic in memory, however large the files are.
    """
    first = Window.partitionBy("txn_id").orderBy(*MESSAGE_ORDER)
    return accepted.repartition("txn_id").withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1).drop("_n")


def accepted_transactions(messages: DataFrame, with_position: bool = False) -> DataFrame:
    """Typed transactions, one per txn_id; optionally with the winning record's position."""
    decoded = decode_messages(messages).filter(F.col("reason").isNull())
    cols = list(TRANSACTION_COLUMNS) + (list(MESSAGE_ORDER) if with_position else [])
    return dedupe_first_delivery(decoded.select(*cols, *[c for c in MESSAGE_ORDER if c not in cols])).select(*cols)


def parse_transactions(messages: DataFrame) -> DataFrame:
    """The 14 typed transaction columns, one row per accepted txn_id."""
    return accepted_transactions(messages)


def rejected_transactions(messages: DataFrame) -> DataFrame:
    """Quarantine: every record that is not accepted, with its first failing reason and raw value."""
    return (decode_messages(messages).filter(F.col("reason").isNotNull())
            .select("msg_partition", "msg_offset", "msg_timestamp", "reason", F.col("msg_value").alias("raw")))


def enrich_merchant_risk(transactions: DataFrame, merchant_risk: DataFrame,
                         defaults: EnrichDefaults = ENRICH, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Attach the merchant risk score and category by exact merchant code.

    NULL or unknown codes get the defaults.  One row out per row in; the
    planner broadcasts the lookup if it is small.
    """
    lookup = (merchant_risk.filter(F.col("mcc").isNotNull())
              .groupBy("mcc")
              .agg(F.min_by(F.struct("risk_score", "risk_category"), F.struct("risk_score", "risk_category"))
                   .alias("_r"))
              .select(F.col("mcc").alias("_mcc"), F.col("_r.risk_score").alias("_score"),
                      F.col("_r.risk_category").alias("_category")))
    joined = transactions.join(lookup, F.col("merchant_category_code") == F.col("_mcc"), "left")
    base = list(keep) if keep is not None else transactions.columns
    return joined.select(
        *base,
        F.coalesce(F.col("_score"), F.lit(defaults.risk_score).cast("decimal(3,2)")).alias("merchant_risk_score"),
        F.coalesce(F.col("_category"), F.lit(defaults.risk_category)).alias("merchant_risk_category"),
    )


ENRICHED_COLUMNS = ("txn_id", "customer_id", "merchant_category_code", "amount", "txn_timestamp",
                    "merchant_risk_score", "merchant_risk_category")


def add_flags(enriched: DataFrame, rules: FlagRules = FLAGS) -> DataFrame:
    """Add ``timestamp_ms`` and the five predicate columns."""
    return enriched.select(
        "*",
        epoch_millis("txn_timestamp").alias("timestamp_ms"),
        P.settled_debit(rules).alias("settled_debit"),
        P.discretionary(rules).alias("discretionary"),
        P.atm(rules).alias("atm"),
        P.lending(rules).alias("lending"),
        P.failed_autodebit(rules).alias("failed_autodebit"),
    )


FLAG_COLUMNS = ("txn_id", "customer_id", "timestamp_ms", "settled_debit", "discretionary", "atm",
                "lending", "failed_autodebit")


def flagged_transactions(messages: DataFrame, merchant_risk: DataFrame, rules: FlagRules = FLAGS) -> DataFrame:
    """Accepted, enriched transactions with their predicate flags (all columns kept)."""
    return add_flags(enrich_merchant_risk(parse_transactions(messages), merchant_risk), rules)


def keyed_json_messages(transactions: DataFrame, topic: str = "transactions") -> DataFrame:
    """Accepted transactions as (topic, key, value) with value a JSON object of the 14 fields.

    amount is written as a number with two places and txn_timestamp as decimal
    epoch seconds, so decoding the values again gives back the same rows.
    """
    seconds = (F.unix_micros("txn_timestamp").cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    value = F.to_json(F.struct(*[seconds.alias(c) if c == "txn_timestamp" else F.col(c)
                                 for c in TRANSACTION_COLUMNS]), {"ignoreNullFields": "false"})
    return transactions.select(F.lit(topic).alias("topic"), F.col("customer_id").alias("key"),
                               value.alias("value"))


def late_transactions(kept: DataFrame, delay_ms: int = 60_000, bucket_ms: int = 60_000,
                      block_offsets: int = 10_000, stored: bool = False) -> DataFrame:
    """Accepted transactions that an event-time watermark of ``delay_ms`` would have dropped.

    ``kept`` is one row per txn_id with its winning record's position.  In
    topic order, m is the greatest txn_timestamp of all earlier kept records;
    a record is late when its txn_timestamp < m - delay.  The running maximum
    is a prefix maximum over nested stretches of the topic: time buckets, the
    broker times in a bucket, and blocks of offsets at one broker time.  Only
    the records of one block are sorted together, so a bulk load that lands in
    one minute, or at one instant, spreads over many tasks.

    The rows are read several times; ``stored`` says that ``kept`` is
    materialized already and need not be written again.
    """
    rows = kept.select("txn_id", "customer_id", "txn_timestamp", *MESSAGE_ORDER,
                       F.floor(F.unix_millis("msg_timestamp") / F.lit(bucket_ms)).cast("long").alias("_bucket"),
                       F.floor(F.col("msg_offset") / F.lit(block_offsets)).cast("long").alias("_block"))
    rows = rows if stored else reusable(rows)
    path: list[str] = []
    before = None
    for level in (["_bucket"], ["msg_timestamp"], ["msg_partition", "_block"]):
        parent, path = path, path + level
        earlier = Window.partitionBy(*parent).orderBy(*level).rowsBetween(Window.unboundedPreceding, -1)
        tops = rows.groupBy(*path).agg(F.max("txn_timestamp").alias("_top"))
        inside = tops.select(*path, F.max("_top").over(earlier).alias("_inside"))
        before = inside.withColumnRenamed("_inside", "_before") if before is None else \
            inside.join(before, parent, "left").select(*path, F.greatest("_inside", "_before").alias("_before"))
    in_block = Window.partitionBy(*path).orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.select("*", F.max("txn_timestamp").over(in_block).alias("_local"))
    late = local.join(before, path, "left").withColumn("_m", F.greatest("_local", "_before")).filter(
        F.unix_micros("txn_timestamp") < F.unix_micros("_m") - F.lit(delay_ms * 1000))
    lateness = F.floor((F.unix_micros("_m") - F.unix_micros("txn_timestamp")) / F.lit(1000)).cast("long")
    return late.select("txn_id", "customer_id", "txn_timestamp", "msg_timestamp", lateness.alias("lateness_ms"))


def json_object_records(messages: DataFrame) -> DataFrame:
    """Every record whose value is a JSON object (copies included), with its raw field values.

    amount and txn_timestamp are reported as present or not: a field is
    missing when it is absent or JSON null.
    """
    w = messages.select(json_object("msg_value", TXN_WIRE).alias("w")).filter(F.col("w").isNotNull())

    def present(c: str) -> Column:
        v = F.col(f"w.{c}")
        return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False))

    text = [F.try_variant_get(F.col(f"w.{c}"), "$", "string").alias(c) if c in ("txn_id", "customer_id") else
            F.col(f"w.{c}").alias(c) for c in TRANSACTION_COLUMNS if c not in ("amount", "txn_timestamp")]
    return w.select(*text,
                    present("amount").alias("amount_present"), present("txn_timestamp").alias("timestamp_present"))
