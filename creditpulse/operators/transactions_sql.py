"""DuckDB statements that state what the transaction operators return.

They run over views named like the tables and serve as independent checks of
the Spark code; they are written for clarity, not speed.
"""

from creditpulse.operators.app_sql import UPSERT_MERCHANT_RISK_SQL

# Accepted records, typed, one per txn_id (earliest delivery wins).
PARSED_TRANSACTIONS_CTE = r"""
valid AS (
  SELECT msg_partition, msg_offset, msg_timestamp, msg_value,
         CASE WHEN coalesce(json_valid(msg_value), false) THEN msg_value END AS j
  FROM txn_messages
),
src AS (
  SELECT msg_partition, msg_offset, msg_timestamp, msg_value,
         CASE WHEN coalesce(json_type(j) = 'OBJECT', false) THEN j END AS msg_obj,
         coalesce(json_type(j) = 'OBJECT', false) AS is_obj
  FROM valid
),
objs AS (
  SELECT msg_partition, msg_offset, msg_timestamp, msg_value, is_obj,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.txn_id') END AS txn_id,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.customer_id') END AS customer_id,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.account_id') END AS account_id,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.txn_type') END AS txn_type,
    CASE WHEN is_obj AND json_type(msg_obj, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
         THEN TRY_CAST(round(TRY_CAST(json_extract_string(msg_obj, '$.amount') AS DECIMAL(38, 9)), 2) AS DECIMAL(15, 2))
    END AS amount,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.currency') END AS currency,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.merchant_id') END AS merchant_id,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.merchant_category_code') END AS merchant_category_code,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.merchant_name') END AS merchant_name,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.direction') END AS direction,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.status') END AS status,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.channel') END AS channel,
    CASE WHEN is_obj THEN json_extract_string(msg_obj, '$.description') END AS description,
    CASE
      WHEN NOT is_obj THEN NULL
      WHEN json_type(msg_obj, '$.txn_timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN to_timestamp(0) + to_microseconds(CAST(floor(CAST(regexp_extract(msg_obj,
               '"txn_timestamp"\s*:\s*(-?[0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(21, 9)) * 1000000) AS BIGINT))
      WHEN json_type(msg_obj, '$.txn_timestamp') = 'VARCHAR'
           AND regexp_matches(json_extract_string(msg_obj, '$.txn_timestamp'),
               '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)$')
        THEN TRY_CAST(json_extract_string(msg_obj, '$.txn_timestamp') AS TIMESTAMPTZ)
    END AS txn_timestamp
  FROM src WHERE is_obj
),
fields AS (
  SELECT * FROM objs
  UNION ALL BY NAME
  SELECT msg_partition, msg_offset, msg_timestamp, msg_value, is_obj FROM src WHERE NOT is_obj
),
classified AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'malformed'
         WHEN txn_id IS NULL THEN 'missing_txn_id'
         WHEN customer_id IS NULL THEN 'missing_customer_id'
         WHEN amount IS NULL THEN 'missing_amount'
         WHEN txn_timestamp IS NULL THEN 'missing_timestamp'
    END AS reason
  FROM fields
),
parsed AS (
  SELECT txn_id, customer_id, account_id, txn_type, amount, currency, merchant_id, merchant_category_code,
         merchant_name, direction, status, channel, description, txn_timestamp,
         msg_timestamp, msg_partition, msg_offset
  FROM classified
  WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
)
"""

PARSE_TRANSACTIONS_SQL = f"""
WITH {PARSED_TRANSACTIONS_CTE}
SELECT txn_id, customer_id, account_id, txn_type, amount, currency, merchant_id, merchant_category_code,
       merchant_name, direction, status, channel, description, txn_timestamp
FROM parsed
"""

REJECTED_TRANSACTIONS_SQL = f"""
WITH {PARSED_TRANSACTIONS_CTE}
SELECT msg_partition, msg_offset, msg_timestamp, reason, msg_value AS raw
FROM classified WHERE reason IS NOT NULL
"""

ENRICHED_CTE = PARSED_TRANSACTIONS_CTE + r""",
enriched AS (
  SELECT p.*, coalesce(m.risk_score, CAST(0.50 AS DECIMAL(3, 2))) AS merchant_risk_score,
         coalesce(m.risk_category, 'medium') AS merchant_risk_category
  FROM parsed p LEFT JOIN merchant_risk m ON p.merchant_category_code = m.mcc
),
flagged AS (
  SELECT *, epoch_us(txn_timestamp) // 1000 AS timestamp_ms,
    coalesce(direction = 'debit' AND status = 'success', false) AS settled_debit,
    coalesce(direction = 'debit' AND status = 'success', false)
      AND coalesce(merchant_category_code IN ('5691', '5732', '7011', '5812', '5944', '5945', '7832'), false) AS discretionary,
    coalesce(direction = 'debit' AND status = 'success', false)
      AND (coalesce(txn_type = 'ATM', false) OR coalesce(merchant_category_code = '6011', false)) AS atm,
    coalesce(direction = 'debit' AND status = 'success', false)
      AND (coalesce(merchant_category_code IN ('6051', '6012'), false) OR merchant_risk_category = 'critical') AS lending,
    coalesce(txn_type = 'auto_debit' AND status = 'failed', false) AS failed_autodebit
  FROM enriched
)
"""

ENRICH_MERCHANT_RISK_SQL = f"""
WITH {ENRICHED_CTE}
SELECT txn_id, customer_id, merchant_category_code, amount, txn_timestamp, merchant_risk_score,
       merchant_risk_category
FROM enriched
"""

TRANSACTION_FLAGS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT txn_id, customer_id, timestamp_ms, settled_debit, discretionary, atm, lending, failed_autodebit
FROM flagged
"""

KEYED_JSON_MESSAGES_SQL = f"""
WITH {PARSED_TRANSACTIONS_CTE}
SELECT 'transactions' AS topic, customer_id AS key FROM parsed
"""

# Window totals -> the seven features; the average is half-up on integer cents.
VECTOR_SELECT = r"""
  CAST(spend AS DECIMAL(15, 2)) AS discretionary_spend_7d,
  CAST(atm_n AS BIGINT) AS atm_withdrawals_count_7d,
  CAST(lending_n AS BIGINT) AS lending_app_txn_count_7d,
  CAST(risk AS DECIMAL(15, 2)) AS weighted_lending_risk_7d,
  CAST(failed_n AS BIGINT) AS failed_autodebits_count_7d,
  CAST(total_n AS BIGINT) AS total_txn_count_7d,
  CAST(CASE WHEN total_n = 0 THEN 0
       ELSE sign(amount_cents) * ((2 * abs(amount_cents) + total_n) // (2 * total_n)) END / 100.0
       AS DECIMAL(15, 2)) AS avg_txn_amount_7d
"""

MEASURES_CTE = ENRICHED_CTE + r""",
measures AS (
  SELECT customer_id, txn_id, timestamp_ms,
    CASE WHEN discretionary THEN amount ELSE 0 END AS spend_c,
    CAST(atm AS BIGINT) AS atm_c, CAST(lending AS BIGINT) AS lending_c,
    CASE WHEN lending THEN merchant_risk_score ELSE 0 END AS risk_c,
    CAST(failed_autodebit AS BIGINT) AS failed_c,
    CAST(round(amount * 100) AS HUGEINT) AS cents_c
  FROM flagged
)
"""

ROLLING_CTE = MEASURES_CTE + r""",
win AS (
  SELECT customer_id, txn_id, timestamp_ms,
    sum(spend_c) OVER w AS spend, sum(atm_c) OVER w AS atm_n, sum(lending_c) OVER w AS lending_n,
    sum(risk_c) OVER w AS risk, sum(failed_c) OVER w AS failed_n, count(*) OVER w AS total_n,
    sum(cents_c) OVER w AS amount_cents
  FROM measures
  WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp_ms RANGE BETWEEN 604800000 PRECEDING AND CURRENT ROW)
)
"""

ROLLING_FEATURES_SQL = f"""
WITH {ROLLING_CTE}
SELECT customer_id, txn_id, timestamp_ms, {VECTOR_SELECT} FROM win
"""

EXPIRY_FEATURES_SQL = f"""
WITH {MEASURES_CTE},
probes AS (SELECT DISTINCT customer_id, timestamp_ms + 604800000 AS t FROM measures),
win AS (
  SELECT p.customer_id, p.t AS timestamp_ms,
    coalesce(sum(spend_c), 0) AS spend, coalesce(sum(atm_c), 0) AS atm_n, coalesce(sum(lending_c), 0) AS lending_n,
    coalesce(sum(risk_c), 0) AS risk, coalesce(sum(failed_c), 0) AS failed_n, count(m.txn_id) AS total_n,
    coalesce(sum(cents_c), 0) AS amount_cents
  FROM probes p LEFT JOIN measures m
    ON m.customer_id = p.customer_id AND m.timestamp_ms > p.t - 604800000 AND m.timestamp_ms <= p.t
  GROUP BY p.customer_id, p.t
)
SELECT customer_id, timestamp_ms, {VECTOR_SELECT} FROM win
"""


def snapshot_sql(as_of_ms: int) -> str:
    """Seven features of every customer over [as_of - 7 d, as_of]."""
    return f"""
WITH {MEASURES_CTE},
win AS (
  SELECT c.customer_id,
    coalesce(sum(spend_c), 0) AS spend, coalesce(sum(atm_c), 0) AS atm_n, coalesce(sum(lending_c), 0) AS lending_n,
    coalesce(sum(risk_c), 0) AS risk, coalesce(sum(failed_c), 0) AS failed_n, count(m.txn_id) AS total_n,
    coalesce(sum(cents_c), 0) AS amount_cents
  FROM customers c LEFT JOIN measures m
    ON m.customer_id = c.customer_id AND m.timestamp_ms BETWEEN {as_of_ms} - 604800000 AND {as_of_ms}
  GROUP BY c.customer_id
)
SELECT customer_id, CAST({as_of_ms} AS BIGINT) AS timestamp_ms, {VECTOR_SELECT} FROM win
"""


def risk_tier_sql(as_of_ms: int, as_of_day: int) -> str:
    """Rule score per customer from the snapshot and the salary calendar."""
    return f"""
WITH snap AS ({snapshot_sql(as_of_ms)}),
base AS (
  SELECT s.customer_id, s.weighted_lending_risk_7d, s.atm_withdrawals_count_7d, s.failed_autodebits_count_7d,
    CAST(CASE WHEN {as_of_day} - c.expected_salary_day < 0 THEN 0 ELSE {as_of_day} - c.expected_salary_day END
         AS INTEGER) AS salary_delay_days
  FROM snap s JOIN customers c USING (customer_id)
),
p AS (
  SELECT *, CAST(0.10 AS DOUBLE)
      + coalesce(CAST(weighted_lending_risk_7d AS DOUBLE), 0.0) * CAST(0.15 AS DOUBLE)
      + coalesce(CAST(atm_withdrawals_count_7d AS DOUBLE), 0.0) * CAST(0.02 AS DOUBLE)
      + coalesce(CAST(failed_autodebits_count_7d AS DOUBLE), 0.0) * CAST(0.20 AS DOUBLE)
      + coalesce(CAST(salary_delay_days AS DOUBLE), 0.0) * CAST(0.05 AS DOUBLE) AS raw_p
  FROM base
),
q AS (SELECT *, CASE WHEN raw_p < 0 THEN 0.0 WHEN raw_p > 1 THEN 1.0 ELSE raw_p END AS risk_probability FROM p)
SELECT customer_id, weighted_lending_risk_7d, atm_withdrawals_count_7d, failed_autodebits_count_7d,
       salary_delay_days, risk_probability,
       CAST(trunc(CAST(850.0 AS DOUBLE) - risk_probability * CAST(550.0 AS DOUBLE)) AS INTEGER) AS credit_score,
       CASE WHEN risk_probability >= 0.70 THEN 'critical' WHEN risk_probability >= 0.50 THEN 'watch'
            ELSE 'stable' END AS risk_tier
FROM q
"""


def _ts_sql(ms: int) -> str:
    return f"(to_timestamp(0) + to_milliseconds(CAST({ms} AS BIGINT)))"


def daily_panel_sql(first_day: str = "2024-01-08", last_day: str = "2024-04-01") -> str:
    """Snapshot of every customer at every midnight of the period."""
    return f"""
WITH {MEASURES_CTE},
days AS (
  SELECT CAST(d AS DATE) AS snapshot_date, epoch_us(CAST(d AS TIMESTAMP)) // 1000 AS day_ms
  FROM (SELECT unnest(generate_series(TIMESTAMP '{first_day}', TIMESTAMP '{last_day}', INTERVAL 1 DAY)) AS d)
),
win AS (
  SELECT c.customer_id, d.snapshot_date,
    coalesce(sum(spend_c), 0) AS spend, coalesce(sum(atm_c), 0) AS atm_n, coalesce(sum(lending_c), 0) AS lending_n,
    coalesce(sum(risk_c), 0) AS risk, coalesce(sum(failed_c), 0) AS failed_n, count(m.txn_id) AS total_n,
    coalesce(sum(cents_c), 0) AS amount_cents
  FROM customers c CROSS JOIN days d
  LEFT JOIN measures m
    ON m.customer_id = c.customer_id AND m.timestamp_ms BETWEEN d.day_ms - 604800000 AND d.day_ms
  GROUP BY c.customer_id, d.snapshot_date
)
SELECT customer_id, snapshot_date, {VECTOR_SELECT} FROM win
"""


def latest_features_sql(as_of_ms: int) -> str:
    """Newest event or expiry vector per customer at as_of; expiry wins ties."""
    return f"""
WITH r AS (WITH {ROLLING_CTE} SELECT customer_id, timestamp_ms, 0 AS kind, {VECTOR_SELECT} FROM win),
e AS ({EXPIRY_FEATURES_SQL}),
cand AS (
  SELECT * FROM r WHERE timestamp_ms <= {as_of_ms}
  UNION ALL
  SELECT customer_id, timestamp_ms, 1 AS kind, discretionary_spend_7d, atm_withdrawals_count_7d,
         lending_app_txn_count_7d, weighted_lending_risk_7d, failed_autodebits_count_7d, total_txn_count_7d,
         avg_txn_amount_7d
  FROM e WHERE timestamp_ms <= {as_of_ms}
)
SELECT customer_id, timestamp_ms, discretionary_spend_7d, atm_withdrawals_count_7d, lending_app_txn_count_7d,
       weighted_lending_risk_7d, failed_autodebits_count_7d, total_txn_count_7d, avg_txn_amount_7d
FROM cand
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY timestamp_ms DESC, kind DESC) = 1
"""


def online_hashes_sql(as_of_ms: int) -> str:
    return f"""
WITH l AS ({latest_features_sql(as_of_ms)})
SELECT 'customer_features:' || customer_id AS key,
  MAP {{'customer_id': customer_id,
       'timestamp_ms': CAST(timestamp_ms AS VARCHAR),
       'discretionary_spend_7d': CAST(discretionary_spend_7d AS VARCHAR),
       'atm_withdrawals_count_7d': CAST(atm_withdrawals_count_7d AS VARCHAR),
       'lending_app_txn_count_7d': CAST(lending_app_txn_count_7d AS VARCHAR),
       'weighted_lending_risk_7d': CAST(weighted_lending_risk_7d AS VARCHAR),
       'failed_autodebits_count_7d': CAST(failed_autodebits_count_7d AS VARCHAR),
       'total_txn_count_7d': CAST(total_txn_count_7d AS VARCHAR),
       'avg_txn_amount_7d': CAST(avg_txn_amount_7d AS VARCHAR)}} AS fields
FROM l
"""


def backfill_sql(start_ms: int, end_ms: int) -> str:
    return f"""
WITH r AS ({ROLLING_FEATURES_SQL})
SELECT customer_id, {_ts_sql("timestamp_ms")} AS feature_timestamp,
  discretionary_spend_7d, CAST(atm_withdrawals_count_7d AS INTEGER) AS atm_withdrawals_count_7d,
  CAST(lending_app_txn_count_7d AS INTEGER) AS lending_app_txn_count_7d, weighted_lending_risk_7d,
  CAST(0 AS DECIMAL(15, 2)) AS savings_balance_pct_change_7d,
  CAST(failed_autodebits_count_7d AS INTEGER) AS failed_autodebits_count_7d,
  CAST(total_txn_count_7d AS INTEGER) AS total_txn_count_7d, avg_txn_amount_7d,
  CAST(NULL AS INTEGER) AS salary_delay_days, CAST(NULL AS DECIMAL(5, 1)) AS utility_payment_avg_delay_days,
  CAST(NULL AS DECIMAL(15, 2)) AS discretionary_spend_trend
FROM r WHERE timestamp_ms >= {start_ms} AND timestamp_ms < {end_ms}
"""


def tier_counts_sql(as_of_ms: int, as_of_day: int) -> str:
    return f"""
WITH t AS ({risk_tier_sql(as_of_ms, as_of_day)})
SELECT c.region, t.risk_tier, count(*) AS customers, avg(t.risk_probability) AS avg_risk_probability
FROM t JOIN customers c USING (customer_id)
GROUP BY c.region, t.risk_tier
"""


def tier_transitions_sql(from_ms: int, from_day: int, to_ms: int, to_day: int) -> str:
    return f"""
WITH a AS ({risk_tier_sql(from_ms, from_day)}), b AS ({risk_tier_sql(to_ms, to_day)})
SELECT a.risk_tier AS from_tier, b.risk_tier AS to_tier, count(*) AS customers
FROM a JOIN b USING (customer_id) GROUP BY 1, 2
"""


def top_risk_sql(as_of_ms: int, as_of_day: int, k: int = 100) -> str:
    return f"""
WITH t AS ({risk_tier_sql(as_of_ms, as_of_day)})
SELECT CAST(row_number() OVER (ORDER BY risk_probability DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, risk_probability, credit_score, risk_tier
FROM t ORDER BY risk_probability DESC, customer_id ASC LIMIT {k}
"""


DAILY_CATEGORY_SPEND_SQL = f"""
WITH {ENRICHED_CTE}
SELECT CAST(txn_timestamp AT TIME ZONE 'UTC' AS DATE) AS txn_date, merchant_risk_category,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(25, 2)) AS spend, count(DISTINCT customer_id) AS customers
FROM flagged WHERE settled_debit GROUP BY 1, 2
"""

LATE_TRANSACTIONS_SQL = f"""
WITH {PARSED_TRANSACTIONS_CTE},
m AS (
  SELECT *, max(txn_timestamp) OVER (ORDER BY msg_timestamp, msg_partition, msg_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM parsed
)
SELECT txn_id, customer_id, txn_timestamp, msg_timestamp,
       CAST((epoch_us(m) - epoch_us(txn_timestamp)) // 1000 AS BIGINT) AS lateness_ms
FROM m WHERE epoch_us(txn_timestamp) < epoch_us(m) - 60000000
"""


def customer_profile_sql(as_of_ms: int, as_of_day: int) -> str:
    return f"""
WITH t AS ({risk_tier_sql(as_of_ms, as_of_day)}),
s AS ({snapshot_sql(as_of_ms)}),
a AS (
  SELECT c.customer_id, count(*) AS n, CAST(sum(a.balance) AS DECIMAL(25, 2)) AS total_balance
  FROM customers c JOIN accounts a USING (customer_id) GROUP BY 1
)
SELECT c.customer_id, c.region, c.credit_bureau_score, CAST(coalesce(a.n, 0) AS BIGINT) AS accounts,
       a.total_balance, s.total_txn_count_7d, s.discretionary_spend_7d, t.risk_probability, t.risk_tier
FROM customers c JOIN t USING (customer_id) JOIN s USING (customer_id) LEFT JOIN a USING (customer_id)
"""


def merchant_risk_impact_sql(as_of_ms: int, as_of_day: int) -> str:
    """Scores under the lookup as it is and under the changed one."""
    return f"""
WITH changed AS ({UPSERT_MERCHANT_RISK_SQL}), a AS ({risk_tier_sql(as_of_ms, as_of_day)}),
b AS (SELECT * FROM (WITH merchant_risk AS (SELECT * FROM changed) SELECT * FROM ({risk_tier_sql(as_of_ms, as_of_day)})))
SELECT a.customer_id, a.risk_probability AS current_probability, b.risk_probability AS new_probability,
       a.risk_tier AS current_tier, b.risk_tier AS new_tier
FROM a JOIN b USING (customer_id) WHERE a.risk_probability <> b.risk_probability
"""
