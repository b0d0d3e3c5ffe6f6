"""DuckDB statements for the account and balance queries."""

from __future__ import annotations

from creditpulse.operators.transactions_sql import PARSED_TRANSACTIONS_CTE


def _ts(ms: int) -> str:
    return f"(to_timestamp(0) + to_milliseconds(CAST({ms} AS BIGINT)))"


CUSTOMER_ACCOUNTS_SQL = """
SELECT c.customer_id, a.account_id, a.balance FROM customers c JOIN accounts a ON a.customer_id = c.customer_id
"""

RUNNING_BALANCE_SQL = f"""
WITH {PARSED_TRANSACTIONS_CTE},
rows AS (
  SELECT p.txn_id, p.account_id, a.customer_id, a.account_type, a.balance AS opening, p.txn_timestamp,
    CASE WHEN p.status = 'success' AND p.direction = 'debit' THEN -p.amount
         WHEN p.status = 'success' AND p.direction = 'credit' THEN p.amount ELSE 0 END AS delta
  FROM parsed p JOIN accounts a ON a.account_id = p.account_id
)
SELECT txn_id, account_id, customer_id, account_type,
  CAST(opening + sum(delta) OVER (PARTITION BY account_id ORDER BY txn_timestamp, txn_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(15, 2)) AS balance,
  txn_timestamp AS updated_at
FROM rows
"""


def account_balance_sql(as_of_ms: int) -> str:
    return f"""
WITH u AS (
  SELECT account_id, balance, updated_at FROM account_updates
  WHERE balance IS NOT NULL AND updated_at <= {_ts(as_of_ms)}
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, balance DESC) = 1
)
SELECT a.account_id, a.customer_id, u.balance, u.updated_at AS balance_at
FROM accounts a LEFT JOIN u USING (account_id)
"""


def savings_change_sql(as_of_ms: int) -> str:
    t = _ts(as_of_ms)
    return f"""
WITH s AS (
  SELECT customer_id, account_id, balance, updated_at FROM account_updates
  WHERE account_type = 'savings' AND balance IS NOT NULL AND updated_at <= {t}
),
cur AS (
  SELECT customer_id, account_id, balance FROM s
  QUALIFY row_number() OVER (PARTITION BY customer_id, account_id ORDER BY updated_at DESC, balance DESC) = 1
),
base AS (
  SELECT customer_id, account_id, balance FROM s WHERE updated_at <= {t} - to_milliseconds(CAST(604800000 AS BIGINT))
  QUALIFY row_number() OVER (PARTITION BY customer_id, account_id ORDER BY updated_at DESC, balance DESC) = 1
),
sums AS (
  SELECT cur.customer_id, sum(CAST(round(cur.balance * 100) AS HUGEINT)) AS cur_c,
         sum(CAST(round(base.balance * 100) AS HUGEINT)) AS base_c
  FROM cur JOIN base ON base.customer_id = cur.customer_id AND base.account_id = cur.account_id
  GROUP BY 1
)
SELECT c.customer_id,
  CAST(CASE WHEN s.base_c IS NULL OR s.base_c = 0 THEN 0
       ELSE sign(10000 * (s.cur_c - s.base_c)) * ((2 * abs(10000 * (s.cur_c - s.base_c)) + abs(s.base_c))
                                                  // (2 * abs(s.base_c))) / 100.0 END AS DECIMAL(15, 2))
    AS savings_balance_pct_change_7d
FROM customers c LEFT JOIN sums s USING (customer_id)
"""


RECONCILE_BALANCES_SQL = f"""
WITH {PARSED_TRANSACTIONS_CTE},
reports AS (
  SELECT account_id, updated_at, max(balance) AS balance FROM account_updates WHERE balance IS NOT NULL GROUP BY 1, 2
),
changes AS (
  SELECT account_id, lag(updated_at) OVER w AS previous_at, updated_at, balance - lag(balance) OVER w AS reported
  FROM reports WINDOW w AS (PARTITION BY account_id ORDER BY updated_at)
),
posted AS (
  SELECT c.*, count(p.txn_id) AS postings, coalesce(sum(CASE p.direction WHEN 'credit' THEN p.amount ELSE -p.amount END), 0) AS moved
  FROM changes c LEFT JOIN parsed p ON p.account_id = c.account_id AND p.txn_timestamp > c.previous_at
    AND p.txn_timestamp <= c.updated_at AND p.status = 'success' AND p.direction IN ('credit', 'debit')
  WHERE c.previous_at IS NOT NULL GROUP BY ALL
)
SELECT account_id, previous_at, updated_at, CAST(reported AS DECIMAL(25, 2)) AS reported_change, postings,
       CAST(moved AS DECIMAL(25, 2)) AS posted_change, CAST(reported - moved AS DECIMAL(25, 2)) AS unexplained
FROM posted
"""
