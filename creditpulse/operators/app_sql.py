"""DuckDB statements for the app's update path, its outbox and the merchant lookup."""

REQUESTS_CTE = """
req AS (
  SELECT * FROM (SELECT DISTINCT change_id, customer_id, email, requested_at FROM email_changes WHERE email IS NOT NULL)
  WHERE customer_id IN (SELECT id FROM app_customers)
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY customer_id, email, requested_at) = 1
),
win AS (
  SELECT * FROM req
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, change_id DESC) = 1
)
"""

APPLY_EMAIL_UPDATES_SQL = f"""
WITH {REQUESTS_CTE}
SELECT a.id, a.name, CASE WHEN w.change_id IS NOT NULL THEN w.email ELSE a.email END AS email, a.created_at,
       CASE WHEN w.change_id IS NOT NULL THEN w.requested_at ELSE a.updated_at END AS updated_at,
       w.change_id IS NOT NULL AS changed
FROM app_customers a LEFT JOIN win w ON w.customer_id = a.id
"""

OUTBOX_UPDATED_KEYS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT change_id, 'Customer' AS aggregatetype, CAST(customer_id AS VARCHAR) AS aggregateid, 'CustomerUpdated' AS type,
       requested_at AS created_at, email, customer_id
FROM req
"""

ROUTE_OUTBOX_SQL = """
SELECT id AS event_id, 'outbox.event.' || aggregatetype AS topic, aggregateid AS key, type AS event_type,
       payload AS value, created_at
FROM outbox
"""

UPSERT_MERCHANT_RISK_SQL = """
WITH u AS (
  SELECT mcc, category_name, risk_score, risk_category FROM merchant_risk_updates WHERE mcc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY update_seq DESC) = 1
)
SELECT mcc, category_name, risk_score, risk_category FROM merchant_risk WHERE mcc NOT IN (SELECT mcc FROM u)
UNION ALL
SELECT * FROM u
"""

SEED_MERCHANT_RISK_SQL = """
WITH u AS (
  SELECT mcc, category_name, risk_score, risk_category FROM merchant_risk_updates WHERE mcc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY update_seq) = 1
)
SELECT mcc, category_name, risk_score, risk_category FROM merchant_risk
UNION ALL
SELECT * FROM u WHERE mcc NOT IN (SELECT mcc FROM merchant_risk)
"""
