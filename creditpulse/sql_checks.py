"""DuckDB statements stating what each query returns, keyed by query name.

Queries whose output is partly open (generated ids, JSON text layout, which
rows a preview shows) have no statement here; their tests check them by
round trip or by the properties that are fixed.
"""

from __future__ import annotations

import datetime as dt

from creditpulse.config import DEFAULT_AS_OF, UTC
from creditpulse.functions.timecols import to_millis
from creditpulse.operators import app_sql as AS
from creditpulse.operators import cdc_sql as CS
from creditpulse.operators import nightly_sql as NS
from creditpulse.operators import outcomes_sql as OS
from creditpulse.operators import quality_sql as QS
from creditpulse.operators import store_sql as SS
from creditpulse.operators import transactions_sql as TS

_AS_OF_MS = to_millis(DEFAULT_AS_OF)
_DAY = DEFAULT_AS_OF.day
_FROM = dt.datetime(2024, 2, 15, tzinfo=UTC)
_SERIES = [to_millis(dt.datetime(2024, 3, d, tzinfo=UTC)) for d in range(1, 16)]
_PROBES = [to_millis(dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=7 * k)) for k in range(13)]

REFERENCE_SQL: dict[str, str] = {
    "parse_transactions": TS.PARSE_TRANSACTIONS_SQL,
    "rejected_transactions": TS.REJECTED_TRANSACTIONS_SQL,
    "enrich_merchant_risk": TS.ENRICH_MERCHANT_RISK_SQL,
    "transaction_flags": TS.TRANSACTION_FLAGS_SQL,
    "rolling_features": TS.ROLLING_FEATURES_SQL,
    "expiry_features": TS.EXPIRY_FEATURES_SQL,
    "feature_snapshot": TS.snapshot_sql(_AS_OF_MS),
    "daily_feature_panel": TS.daily_panel_sql(),
    "latest_features": TS.latest_features_sql(_AS_OF_MS),
    "online_feature_hashes": TS.online_hashes_sql(_AS_OF_MS),
    "backfill_feature_history": TS.backfill_sql(to_millis(dt.datetime(2024, 3, 1, tzinfo=UTC)), _AS_OF_MS),
    "risk_tier_as_of": TS.risk_tier_sql(_AS_OF_MS, _DAY),
    "tier_counts_by_region": TS.tier_counts_sql(_AS_OF_MS, _DAY),
    "tier_transitions": TS.tier_transitions_sql(to_millis(_FROM), _FROM.day, _AS_OF_MS, _DAY),
    "merchant_risk_impact": TS.merchant_risk_impact_sql(_AS_OF_MS, _DAY),
    "intervention_effect": OS.intervention_effect_sql("2023-12-31", "2024-04-30"),
    "top_risk_customers": TS.top_risk_sql(_AS_OF_MS, _DAY),
    "daily_category_spend": TS.DAILY_CATEGORY_SPEND_SQL,
    "nightly_batch_features": NS.nightly_batch_features_sql(_AS_OF_MS),
    "utility_payment_avg_delay": NS.utility_delay_sql(_AS_OF_MS),
    "discretionary_spend_trend": NS.spend_trend_sql(_AS_OF_MS),
    "materialize_incremental": SS.materialize_sql(_AS_OF_MS),
    "nightly_refresh": SS.nightly_refresh_sql(_AS_OF_MS),
    "daily_refresh_series": SS.daily_refresh_series_sql(_SERIES),
    "feature_drift": OS.feature_drift_sql(),
    "feature_freshness": SS.freshness_sql(_AS_OF_MS),
    "lookup_online_features": SS.lookup_sql(_AS_OF_MS),
    "point_in_time_features": SS.point_in_time_sql(_PROBES),
    "append_risk_scores": SS.risk_scores_sql(_AS_OF_MS),
    "decode_cdc": CS.DECODE_CDC_SQL,
    "cdc_current_state": CS.CDC_CURRENT_STATE_SQL,
    "customers_created_30s": CS.CUSTOMERS_CREATED_30S_SQL,
    "customers_per_minute": CS.CUSTOMERS_PER_MINUTE_SQL,
    "apply_email_updates": AS.APPLY_EMAIL_UPDATES_SQL,
    "route_outbox": AS.ROUTE_OUTBOX_SQL,
    "upsert_merchant_risk": AS.UPSERT_MERCHANT_RISK_SQL,
    "seed_merchant_risk": AS.SEED_MERCHANT_RISK_SQL,
    "table_violations": QS.TABLE_VIOLATIONS_SQL,
    "table_row_counts": QS.TABLE_ROW_COUNTS_SQL,
    "distinct_customers": QS.DISTINCT_CUSTOMERS_SQL,
    "word_count": QS.WORD_COUNT_SQL,
}
