"""DuckDB statements for the table checks."""

TABLE_VIOLATIONS_SQL = r"""
WITH valid AS (
  SELECT CASE WHEN coalesce(json_valid(msg_value), false) THEN msg_value END AS j FROM txn_messages
),
txn AS (
  SELECT json_extract_string(j, '$.txn_id') AS txn_id, json_extract_string(j, '$.txn_type') AS txn_type,
    coalesce(json_type(j, '$.amount') NOT IN ('NULL'), false) AS has_amount,
    json_extract_string(j, '$.direction') AS direction,
    coalesce(json_type(j, '$.txn_timestamp') NOT IN ('NULL'), false) AS has_ts,
    json_extract_string(j, '$.customer_id') AS customer_id, json_extract_string(j, '$.account_id') AS account_id
  FROM valid WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
dup_c AS (SELECT customer_id, count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
dup_a AS (SELECT account_id, count(*) AS n FROM accounts WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
dup_t AS (SELECT txn_id, count(*) AS n FROM txn WHERE txn_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT 'customers' AS table_name, 'not_null' AS rule, 'name' AS column_name,
       CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'accounts', 'not_null', 'account_type', count(*) FILTER (WHERE account_type IS NULL) FROM accounts
UNION ALL SELECT 'transactions', 'not_null', 'txn_id', count(*) FILTER (WHERE txn_id IS NULL) FROM txn
UNION ALL SELECT 'transactions', 'not_null', 'txn_type', count(*) FILTER (WHERE txn_type IS NULL) FROM txn
UNION ALL SELECT 'transactions', 'not_null', 'amount', count(*) FILTER (WHERE NOT has_amount) FROM txn
UNION ALL SELECT 'transactions', 'not_null', 'direction', count(*) FILTER (WHERE direction IS NULL) FROM txn
UNION ALL SELECT 'transactions', 'not_null', 'txn_timestamp', count(*) FILTER (WHERE NOT has_ts) FROM txn
UNION ALL SELECT 'customers', 'duplicate_key', 'customer_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM dup_c
UNION ALL SELECT 'accounts', 'duplicate_key', 'account_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM dup_a
UNION ALL SELECT 'transactions', 'duplicate_key', 'txn_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM dup_t
UNION ALL SELECT 'accounts', 'foreign_key', 'customer_id', count(*) FROM accounts
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'transactions', 'foreign_key', 'customer_id', count(*) FROM txn
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'transactions', 'foreign_key', 'account_id', count(*) FROM txn
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
"""

COUNTED_TABLES = ("txn_messages", "customers", "accounts", "account_updates", "feature_history", "merchant_risk",
                  "merchant_risk_updates", "app_customers", "email_changes", "cdc_messages", "outbox")

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in COUNTED_TABLES)

DISTINCT_CUSTOMERS_SQL = "SELECT DISTINCT customer_id FROM customers"

# Lower-case, then split on every run of characters other than ASCII letters, digits and underscore.
WORD_COUNT_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY 1
"""
