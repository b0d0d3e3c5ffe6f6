"""Every query with a fixed result equals its DuckDB statement on the sf0.01 tables."""

import pytest

from creditpulse.plans import changes, checks, features, outcomes, transactions
from creditpulse.sql_checks import REFERENCE_SQL
from oracle import assert_same, duck

QUERIES = {
    "parse_transactions": transactions.parse_transactions,
    "rejected_transactions": transactions.rejected_transactions,
    "enrich_merchant_risk": transactions.enrich_merchant_risk,
    "transaction_flags": transactions.transaction_flags,
    "rolling_features": transactions.rolling_features,
    "expiry_features": transactions.expiry_features,
    "feature_snapshot": transactions.feature_snapshot,
    "daily_feature_panel": transactions.daily_feature_panel,
    "latest_features": transactions.latest_features,
    "online_feature_hashes": transactions.online_feature_hashes,
    "backfill_feature_history": transactions.backfill_feature_history,
    "risk_tier_as_of": transactions.risk_tier_as_of,
    "tier_counts_by_region": transactions.tier_counts_by_region,
    "tier_transitions": transactions.tier_transitions,
    "merchant_risk_impact": transactions.merchant_risk_impact,
    "intervention_effect": outcomes.intervention_effect,
    "top_risk_customers": transactions.top_risk_customers,
    "daily_category_spend": transactions.daily_category_spend,
    "nightly_batch_features": features.nightly_batch_features,
    "utility_payment_avg_delay": features.utility_payment_avg_delay,
    "discretionary_spend_trend": features.discretionary_spend_trend,
    "materialize_incremental": features.materialize_incremental,
    "nightly_refresh": features.nightly_refresh,
    "daily_refresh_series": features.daily_refresh_series,
    "feature_drift": features.feature_drift,
    "feature_freshness": features.feature_freshness,
    "lookup_online_features": features.lookup_online_features,
    "point_in_time_features": features.point_in_time_features,
    "append_risk_scores": features.append_risk_scores,
    "decode_cdc": changes.decode_cdc,
    "cdc_current_state": changes.cdc_current_state,
    "customers_created_30s": changes.customers_created_30s,
    "customers_per_minute": changes.customers_per_minute,
    "apply_email_updates": changes.apply_email_updates,
    "route_outbox": changes.route_outbox,
    "upsert_merchant_risk": changes.upsert_merchant_risk,
    "seed_merchant_risk": changes.seed_merchant_risk,
    "table_violations": checks.table_violations,
    "table_row_counts": checks.table_row_counts,
    "distinct_customers": checks.distinct_customers,
    "word_count": checks.word_count,
}


def test_every_statement_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, con, name):
    n = assert_same(QUERIES[name](spark, sf001), con, REFERENCE_SQL[name])
    assert n > 0


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.exists(odd):
        pytest.skip("no odd-row tables next to the data folder")
    assert_same(QUERIES[name](spark, odd), duck(odd), REFERENCE_SQL[name])


DUCK_TO_SPARK = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double",
                 "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp", "DATE": "date",
                 "MAP(VARCHAR, VARCHAR)": "map<string,string>"}


def test_statements_state_the_same_columns_and_types(spark, data_root):
    import os
    base = os.path.join(data_root, "sf0.001")
    con = duck(base)
    for name, sql in REFERENCE_SQL.items():
        rel = con.sql(sql)
        want = [(c, DUCK_TO_SPARK.get(str(t), str(t).lower().replace(" ", ""))) for c, t in zip(rel.columns, rel.types)]
        got = [(f.name, f.dataType.simpleString()) for f in QUERIES[name](spark, base).schema.fields]
        assert got == want, name


def test_statements_do_not_depend_on_the_duckdb_time_zone(sf001):
    from oracle import duck_rows
    utc = duck(sf001)
    other = duck(sf001)
    other.execute("SET TimeZone = 'America/New_York'")
    for name, sql in REFERENCE_SQL.items():
        assert duck_rows(utc, sql) == duck_rows(other, sql), name
