"""Change-log records of the app's customers table: decoding, current state, windowed counts.

A record counts when its value is a JSON envelope with op c, r, u or d and a
numeric source.lsn.  A change is identified by its lsn, so redelivered copies
count once.  Signs: c and r give +after, d gives -before, u gives both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.functions.jsontext import json_object, json_type
from creditpulse.schemas import CDC_WIRE

OPS = ("c", "r", "u", "d")
IMAGE_FIELDS = ("id", "name", "email", "created_at", "updated_at")
DECODED_COLUMNS = ("lsn", "op", "sign", "id", "name", "email", "created_at", "updated_at")


def _image(c: str) -> Column:
    return F.struct(
        F.col(f"{c}.id").alias("id"), F.col(f"{c}.name").alias("name"), F.col(f"{c}.email").alias("email"),
        F.col(f"{c}.created_at").try_cast("timestamp").alias("created_at"),
        F.col(f"{c}.updated_at").try_cast("timestamp").alias("updated_at"))


def change_records(messages: DataFrame) -> DataFrame:
    """Every record that counts, row by row: position, lsn, op, typed before/after images, commit time."""
    wire = json_object("msg_value", CDC_WIRE)
    env = messages.select("msg_partition", "msg_offset", wire.alias("e"))
    lsn = F.try_variant_get(F.col("e.source.lsn"), "$", "bigint")
    numeric = ~json_type(F.col("e.source.lsn")).isin("STRING", "BOOLEAN")
    ok = F.col("e").isNotNull() & F.col("e.op").isin(*OPS) & lsn.isNotNull() & numeric
    return env.filter(ok).select("msg_partition", "msg_offset", lsn.alias("lsn"), F.col("e.op").alias("op"),
                                 _image("e.before").alias("before"), _image("e.after").alias("after"),
                                 F.timestamp_millis(F.try_variant_get(F.col("e.source.ts_ms"), "$", "bigint"))
                                 .alias("changed_at"))


def changes(messages: DataFrame) -> DataFrame:
    """One row per distinct lsn: op, typed images and commit time (first copy by partition, offset)."""
    first = F.min_by(F.struct("op", "before", "after", "changed_at"), F.struct("msg_partition", "msg_offset"))
    return (change_records(messages).groupBy("lsn").agg(first.alias("_c"))
            .select("lsn", "_c.op", "_c.before", "_c.after", "_c.changed_at"))


def signed_rows(ch: DataFrame) -> DataFrame:
    """Changes as signed row images: c and r give +after, d gives -before, u gives both."""
    minus = F.when(F.col("op").isin("d", "u"), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("img")))
    plus = F.when(F.col("op").isin("c", "r", "u"), F.struct(F.lit(1).alias("sign"), F.col("after").alias("img")))
    rows = ch.select("lsn", "op", F.explode(F.filter(F.array(minus, plus), lambda x: x.isNotNull())).alias("_r"))
    return rows.select("lsn", "op", F.col("_r.sign").alias("sign"), *[F.col(f"_r.img.{c}").alias(c)
                                                                    for c in IMAGE_FIELDS])


def decode_cdc(messages: DataFrame) -> DataFrame:
    """Signed row images (lsn, op, sign, image fields), each change once."""
    return signed_rows(changes(messages))


def cdc_current_state(messages: DataFrame) -> DataFrame:
    """The table the change log describes: per id the greatest-lsn change, deletes removed."""
    ch = changes(messages)
    key = F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id"))
    last = (ch.select(key.alias("id"), "lsn", "op", "after").filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.max_by(F.struct("op", "after"), F.col("lsn")).alias("_l")))
    return last.filter(F.col("_l.op") != "d").select(
        "id", *[F.col(f"_l.after.{c}").alias(c) for c in IMAGE_FIELDS if c != "id"])


def customer_version_history(messages: DataFrame) -> DataFrame:
    """Every version of each row of the table, valid from its own change to the next one of the same id.

    A delete ends a version without being one; the current version has no end.
    """
    key = F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id"))
    by_id = Window.partitionBy("id").orderBy("lsn")
    rows = changes(messages).withColumn("id", key).filter(F.col("id").isNotNull()).select(
        "lsn", "id", "op", "after", F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(by_id).alias("valid_to"), F.lead("lsn").over(by_id).isNull().alias("is_current"))
    return rows.filter(F.col("op") != "d").select(
        "lsn", "id", *[F.col(f"after.{c}").alias(c) for c in IMAGE_FIELDS if c != "id"],
        "valid_from", "valid_to", "is_current")


def customers_created_30s(decoded: DataFrame, width: str = "30 seconds") -> DataFrame:
    """Net created customers per epoch-aligned tumbling window of created_at; zero windows omitted."""
    counts = (decoded.filter(F.col("created_at").isNotNull())
              .groupBy(F.window("created_at", width).alias("w"))
              .agg(F.sum("sign").cast("bigint").alias("customers_created")))
    return counts.filter(F.col("customers_created") != 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "customers_created")


def customers_per_minute(rows: DataFrame, time_col: str = "created_at", width: str = "1 minute") -> DataFrame:
    """Rows per epoch-aligned tumbling window, keyed by the window start in epoch milliseconds."""
    counts = (rows.filter(F.col(time_col).isNotNull())
              .groupBy(F.window(time_col, width).alias("w")).agg(F.count(F.lit(1)).alias("customer_count")))
    return counts.select(F.unix_millis("w.start").alias("window_start_ms"), "customer_count")
