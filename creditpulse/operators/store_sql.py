"""DuckDB statements for the feature store queries."""

from __future__ import annotations

from creditpulse.operators.nightly_sql import batch_features_cte

STREAMING = ("discretionary_spend_7d", "atm_withdrawals_count_7d", "lending_app_txn_count_7d",
             "weighted_lending_risk_7d", "savings_balance_pct_change_7d", "failed_autodebits_count_7d",
             "total_txn_count_7d", "avg_txn_amount_7d")
BATCH = ("salary_delay_days", "utility_payment_avg_delay_days", "discretionary_spend_trend")
ALL = STREAMING + BATCH
TTL = {"streaming": "to_milliseconds(CAST(604800000 AS BIGINT))", "batch": "to_milliseconds(CAST(2592000000 AS BIGINT))"}
FEATURES = {"streaming": STREAMING, "batch": BATCH}


def _ts(ms: int) -> str:
    return f"(to_timestamp(0) + to_milliseconds(CAST({ms} AS BIGINT)))"


def view_rows_cte(history: str = "feature_history") -> str:
    """CTE ``vrows``: history rows per view, other view's columns NULL, all-NULL rows dropped."""
    parts = []
    for view, feats in FEATURES.items():
        cols = ", ".join(c if c in feats else f"NULL AS {c}" for c in ALL)
        keep = " OR ".join(f"{c} IS NOT NULL" for c in feats)
        parts.append(f"SELECT '{view}' AS view, customer_id, feature_timestamp, {cols} FROM {history} WHERE {keep}")
    typed = ", ".join(f"CAST({c} AS {t}) AS {c}" for c, t in (
        ("discretionary_spend_7d", "DECIMAL(15,2)"), ("atm_withdrawals_count_7d", "INTEGER"),
        ("lending_app_txn_count_7d", "INTEGER"), ("weighted_lending_risk_7d", "DECIMAL(15,2)"),
        ("savings_balance_pct_change_7d", "DECIMAL(15,2)"), ("failed_autodebits_count_7d", "INTEGER"),
        ("total_txn_count_7d", "INTEGER"), ("avg_txn_amount_7d", "DECIMAL(15,2)"),
        ("salary_delay_days", "INTEGER"), ("utility_payment_avg_delay_days", "DECIMAL(5,1)"),
        ("discretionary_spend_trend", "DECIMAL(15,2)")))
    union = "\n  UNION ALL\n  ".join(parts)
    return f"vrows AS (SELECT view, customer_id, feature_timestamp, {typed} FROM (\n  {union}\n))"


def _order(view: str) -> str:
    return ", ".join(["feature_timestamp DESC"] + [f"{c} DESC NULLS LAST" for c in FEATURES[view]])


def _newest(rows: str, partition: str) -> str:
    return "\n  UNION ALL\n  ".join(
        f"SELECT * FROM {rows} WHERE view = '{v}' "
        f"QUALIFY row_number() OVER (PARTITION BY {partition} ORDER BY {_order(v)}) = 1" for v in FEATURES)


def materialize_sql(end_ms: int, history_cte: str = "", history: str = "feature_history") -> str:
    """Newest row per (view, customer) within [end - TTL, end]."""
    end = _ts(end_ms)
    inside = " OR ".join(f"(view = '{v}' AND feature_timestamp BETWEEN {end} - {TTL[v]} AND {end})" for v in FEATURES)
    prefix = f"{history_cte}," if history_cte else ""
    return f"""
WITH {prefix} {view_rows_cte(history)},
inside AS (SELECT * FROM vrows WHERE {inside}),
store AS ({_newest("inside", "customer_id")})
SELECT view, customer_id, feature_timestamp, {", ".join(ALL)} FROM store
"""


def _history_plus_batch(instants_ms: list[int]) -> str:
    streaming_nulls = ", ".join(f"NULL AS {c}" for c in STREAMING)
    return batch_features_cte(instants_ms) + f""",
hist AS (
  SELECT customer_id, feature_timestamp, {", ".join(ALL)} FROM feature_history
  UNION ALL BY NAME
  SELECT customer_id, feature_timestamp, {streaming_nulls}, salary_delay_days, utility_payment_avg_delay_days,
         discretionary_spend_trend FROM batch
)"""


def nightly_refresh_sql(as_of_ms: int) -> str:
    return materialize_sql(as_of_ms, _history_plus_batch([as_of_ms]), "hist")


def daily_refresh_series_sql(instants_ms: list[int]) -> str:
    return materialize_sql(max(instants_ms), _history_plus_batch(instants_ms), "hist")


def freshness_sql(as_of_ms: int) -> str:
    t = _ts(as_of_ms)
    fresh = " OR ".join(f"(g.view = '{v}' AND n.newest >= {t} - {TTL[v]})" for v in FEATURES)
    return f"""
WITH {view_rows_cte()},
newest AS (SELECT view, customer_id, max(feature_timestamp) AS newest FROM vrows WHERE feature_timestamp <= {t} GROUP BY ALL),
grid AS (SELECT c.customer_id, v.view FROM customers c CROSS JOIN (VALUES ('streaming'), ('batch')) v(view)),
st AS (
  SELECT g.view, CASE WHEN n.newest IS NULL THEN 'none' WHEN {fresh} THEN 'fresh' ELSE 'stale' END AS status
  FROM grid g LEFT JOIN newest n ON n.view = g.view AND n.customer_id = g.customer_id
),
pairs AS (SELECT * FROM (VALUES ('streaming'), ('batch')) v(view) CROSS JOIN (VALUES ('fresh'), ('stale'), ('none')) s(status))
SELECT p.view, p.status, CAST(count(st.view) AS BIGINT) AS customers
FROM pairs p LEFT JOIN st ON st.view = p.view AND st.status = p.status GROUP BY 1, 2
"""


def lookup_sql(end_ms: int) -> str:
    return f"""
WITH s AS ({materialize_sql(end_ms)}),
p AS (
  SELECT customer_id,
    max(CASE WHEN view = 'streaming' THEN CAST(discretionary_spend_7d AS DOUBLE) END) AS discretionary_spend_7d,
    max(CASE WHEN view = 'streaming' THEN CAST(atm_withdrawals_count_7d AS BIGINT) END) AS atm_withdrawals_count_7d,
    max(CASE WHEN view = 'streaming' THEN CAST(lending_app_txn_count_7d AS BIGINT) END) AS lending_app_txn_count_7d,
    max(CASE WHEN view = 'streaming' THEN CAST(weighted_lending_risk_7d AS DOUBLE) END) AS weighted_lending_risk_7d,
    max(CASE WHEN view = 'streaming' THEN CAST(failed_autodebits_count_7d AS BIGINT) END) AS failed_autodebits_count_7d,
    max(CASE WHEN view = 'batch' THEN CAST(salary_delay_days AS BIGINT) END) AS salary_delay_days,
    max(CASE WHEN view = 'batch' THEN CAST(utility_payment_avg_delay_days AS DOUBLE) END) AS utility_payment_avg_delay_days
  FROM s GROUP BY 1
)
SELECT c.customer_id, p.discretionary_spend_7d, p.atm_withdrawals_count_7d, p.lending_app_txn_count_7d,
       p.weighted_lending_risk_7d, p.failed_autodebits_count_7d, p.salary_delay_days, p.utility_payment_avg_delay_days
FROM customers c LEFT JOIN p USING (customer_id)
"""


def risk_scores_sql(end_ms: int, model_version: str = "rule-v1") -> str:
    return f"""
WITH l AS ({lookup_sql(end_ms)}),
p AS (
  SELECT customer_id, CAST(0.10 AS DOUBLE)
      + coalesce(weighted_lending_risk_7d, 0.0) * CAST(0.15 AS DOUBLE)
      + coalesce(CAST(atm_withdrawals_count_7d AS DOUBLE), 0.0) * CAST(0.02 AS DOUBLE)
      + coalesce(CAST(failed_autodebits_count_7d AS DOUBLE), 0.0) * CAST(0.20 AS DOUBLE)
      + coalesce(CAST(salary_delay_days AS DOUBLE), 0.0) * CAST(0.05 AS DOUBLE) AS raw_p
  FROM l
),
q AS (SELECT *, CASE WHEN raw_p < 0 THEN 0.0 WHEN raw_p > 1 THEN 1.0 ELSE raw_p END AS pr FROM p)
SELECT customer_id, {_ts(end_ms)} AS score_timestamp, CAST(round(pr, 4) AS DECIMAL(5, 4)) AS risk_probability,
       CAST(trunc(CAST(850.0 AS DOUBLE) - pr * CAST(550.0 AS DOUBLE)) AS INTEGER) AS credit_score,
       CASE WHEN pr >= 0.70 THEN 'critical' WHEN pr >= 0.50 THEN 'watch' ELSE 'stable' END AS risk_tier,
       CAST(NULL AS VARCHAR) AS top_shap_factors, '{model_version}' AS model_version
FROM q
"""


def point_in_time_sql(instants_ms: list[int]) -> str:
    probes = ", ".join(_ts(ms) for ms in instants_ms)
    inside = " OR ".join(f"(r.view = '{v}' AND r.feature_timestamp BETWEEN p.t - {TTL[v]} AND p.t)" for v in FEATURES)
    picks = ",\n    ".join(
        f"max(CASE WHEN view = '{v}' THEN {c} END) AS {c}" for v, feats in FEATURES.items() for c in feats)
    return f"""
WITH {view_rows_cte()},
probes AS (SELECT c.customer_id, t FROM customers c CROSS JOIN (SELECT unnest([{probes}]) AS t)),
matched AS (
  SELECT p.customer_id AS probe_customer, p.t, r.*
  FROM probes p JOIN vrows r ON r.customer_id = p.customer_id AND ({inside})
),
best AS ({_newest("matched", "probe_customer, t, view")}),
wide AS (SELECT probe_customer AS customer_id, t, {picks} FROM best GROUP BY 1, 2)
SELECT p.customer_id, p.t AS event_timestamp, {", ".join("w." + c for c in ALL)}
FROM probes p LEFT JOIN wide w ON w.customer_id = p.customer_id AND w.t = p.t
"""
