"""Declared schemas of the tables, topics and outputs.  Nothing is inferred."""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
SCORE_DECIMAL = T.DecimalType(3, 2)


_SIMPLE = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "date": T.DateType(),
    "variant": T.VariantType(),
}
_FIELD = re.compile(r"\s*(\w+)\s+(decimal\((\d+),\s*(\d+)\)|\w+)\s*(,|$)")


def ddl(text: str) -> T.StructType:
    """A flat schema from ``name type, ...`` (simple types and decimal(p,s) only)."""
    out, pos = [], 0
    while pos < len(text):
        m = _FIELD.match(text, pos)
        if not m:
            raise ValueError(f"bad schema text at {text[pos:]!r}")
        name, typ = m.group(1), m.group(2)
        dtype = T.DecimalType(int(m.group(3)), int(m.group(4))) if m.group(3) else _SIMPLE[typ]
        out.append(T.StructField(name, dtype, True))
        pos = m.end()
    return T.StructType(out)


TABLES: dict[str, T.StructType] = {
    "txn_messages": ddl(
        "msg_partition int, msg_offset bigint, msg_key string, msg_value string, msg_timestamp timestamp"),
    "customers": ddl(
        "customer_id string, name string, age int, gender string, region string, tenure_months int, "
        "product_holdings string, credit_bureau_score int, expected_salary_day int, "
        "preferred_channel string, created_at timestamp, updated_at timestamp"),
    "accounts": ddl(
        "account_id string, customer_id string, account_type string, balance decimal(15,2), "
        "currency string, created_at timestamp, updated_at timestamp"),
    "account_updates": ddl(
        "account_id string, customer_id string, account_type string, balance decimal(15,2), "
        "currency string, updated_at timestamp"),
    "feature_history": ddl(
        "customer_id string, feature_timestamp timestamp, discretionary_spend_7d decimal(15,2), "
        "atm_withdrawals_count_7d int, lending_app_txn_count_7d int, weighted_lending_risk_7d decimal(15,2), "
        "savings_balance_pct_change_7d decimal(15,2), failed_autodebits_count_7d int, "
        "total_txn_count_7d int, avg_txn_amount_7d decimal(15,2), salary_delay_days int, "
        "utility_payment_avg_delay_days decimal(5,1), discretionary_spend_trend decimal(15,2)"),
    "merchant_risk": ddl(
        "mcc string, category_name string, risk_score decimal(3,2), risk_category string"),
    "merchant_risk_updates": ddl(
        "update_seq bigint, mcc string, category_name string, risk_score decimal(3,2), "
        "risk_category string, updated_at timestamp"),
    "app_customers": ddl(
        "id bigint, name string, email string, created_at timestamp, updated_at timestamp"),
    "email_changes": ddl(
        "change_id bigint, customer_id bigint, email string, requested_at timestamp"),
    "cdc_messages": ddl(
        "msg_partition int, msg_offset bigint, msg_key string, msg_value string, msg_timestamp timestamp"),
    "outbox": ddl(
        "id string, aggregatetype string, aggregateid string, type string, payload string, created_at timestamp"),
    "credit_outcomes": ddl(
        "outcome_id bigint, customer_id string, outcome_type string, amount_due decimal(15,2), occurred_at timestamp"),
    "interventions": ddl(
        "intervention_id string, customer_id string, risk_score_at_trigger decimal(5,4), intervention_type string, "
        "channel string, status string, outcome string, triggered_at timestamp, resolved_at timestamp"),
    "documents": ddl("doc_id bigint, text string, lang string, source string, n_chars bigint"),
}

# Wire form of one transaction message.  amount and txn_timestamp arrive as a
# number or a string, and ids count only as strings, so they are kept as
# VARIANT and typed afterwards.
TXN_WIRE = ddl(
    "txn_id variant, customer_id variant, account_id string, txn_type string, amount variant, "
    "currency string, merchant_id string, merchant_category_code string, merchant_name string, "
    "direction string, status string, channel string, description string, txn_timestamp variant")

TRANSACTION = ddl(
    "txn_id string, customer_id string, account_id string, txn_type string, amount decimal(15,2), "
    "currency string, merchant_id string, merchant_category_code string, merchant_name string, "
    "direction string, status string, channel string, description string, txn_timestamp timestamp")
TRANSACTION_COLUMNS = tuple(TRANSACTION.fieldNames())

CDC_IMAGE = ddl("id bigint, name string, email string, created_at string, updated_at string")
CDC_WIRE = T.StructType([
    T.StructField("before", CDC_IMAGE),
    T.StructField("after", CDC_IMAGE),
    T.StructField("source", ddl("lsn variant, ts_ms variant")),
    T.StructField("op", T.StringType()),
])

FEATURE_VECTOR_COLUMNS = (
    "discretionary_spend_7d",
    "atm_withdrawals_count_7d",
    "lending_app_txn_count_7d",
    "weighted_lending_risk_7d",
    "failed_autodebits_count_7d",
    "total_txn_count_7d",
    "avg_txn_amount_7d",
)

RISK_SCORES = ddl(
    "customer_id string, score_timestamp timestamp, risk_probability decimal(5,4), credit_score int, "
    "risk_tier string, top_shap_factors string, model_version string")
