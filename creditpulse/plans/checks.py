"""Table-folder entry points for data checks, counts, inspection and text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpulse.operators import quality as Q
from creditpulse.operators.common import reusable
from creditpulse.operators import transactions as TX
from creditpulse.operators.words import word_count as count_words
from creditpulse.schemas import TABLES
from creditpulse.sources.tables import Tables

COUNTED_TABLES = ("txn_messages", "customers", "accounts", "account_updates", "feature_history", "merchant_risk",
                  "merchant_risk_updates", "app_customers", "email_changes", "cdc_messages", "outbox")


def table_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Not-null, duplicate-key and foreign-key violations of customers, accounts and transactions."""
    t = Tables(spark, base_dir)
    customers = Q.conform_table(t.as_stored("customers"), TABLES["customers"].fieldNames())
    accounts = Q.conform_table(t.as_stored("accounts"), TABLES["accounts"].fieldNames())
    txns = reusable(TX.json_object_records(t.txn_messages).select(
        "txn_id", "customer_id", "account_id", "txn_type", "direction", "currency", "status",
        F.when(F.col("amount_present"), F.lit(1)).alias("amount"),
        F.when(F.col("timestamp_present"), F.lit(1)).alias("txn_timestamp")))
    txns = Q.conform_table(txns, ["currency", "status"])
    parts = [
        Q.not_null_counts(customers, "customers", ["name"]),
        Q.not_null_counts(accounts, "accounts", ["account_type"]),
        Q.not_null_counts(txns, "transactions", ["txn_id", "txn_type", "amount", "direction", "txn_timestamp"]),
        Q.duplicate_key_count(customers, "customers", "customer_id"),
        Q.duplicate_key_count(accounts, "accounts", "account_id"),
        Q.duplicate_key_count(txns, "transactions", "txn_id"),
        Q.foreign_key_count(accounts, "accounts", "customer_id", customers, "customer_id"),
        Q.foreign_key_count(txns, "transactions", "customer_id", customers, "customer_id"),
        Q.foreign_key_count(txns, "transactions", "account_id", accounts, "account_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each input table."""
    t = Tables(spark, base_dir)
    return Q.row_counts({name: t[name] for name in COUNTED_TABLES})


def distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct customer ids of the bank."""
    return Q.distinct_values(Tables(spark, base_dir).customers, "customer_id")


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """A handful of unchanged customer rows for inspection."""
    return Q.preview(Tables(spark, base_dir).customers, n)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts over document texts with the simple tokenizer."""
    return count_words(Tables(spark, base_dir).documents, "text")
