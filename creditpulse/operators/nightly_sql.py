"""DuckDB statements for the nightly batch features, over a list of evaluation instants."""

from __future__ import annotations

from creditpulse.operators.transactions_sql import ENRICHED_CTE


def _days(instants_ms: list[int]) -> str:
    vals = ", ".join(f"(to_timestamp(0) + to_milliseconds(CAST({ms} AS BIGINT)))" for ms in instants_ms)
    return f"days AS (SELECT unnest([{vals}]) AS as_of)"


def batch_features_cte(instants_ms: list[int]) -> str:
    """CTE ``batch`` with one row per customer and instant: the three batch features."""
    return ENRICHED_CTE + f""",
{_days(instants_ms)},
paid AS (
  SELECT customer_id, txn_timestamp AT TIME ZONE 'UTC' AS ts FROM parsed
  WHERE direction = 'debit' AND status = 'success' AND merchant_category_code = '4900'
),
firsts AS (SELECT customer_id, date_trunc('month', ts) AS m, min(ts) AS f FROM paid GROUP BY ALL),
utility AS (
  SELECT f.customer_id, d.as_of, sum(greatest(dayofmonth(f.f) - 5, 0)) AS s, count(*) AS n
  FROM firsts f JOIN days d ON f.f <= (d.as_of AT TIME ZONE 'UTC') GROUP BY ALL
),
trend AS (
  SELECT m.customer_id, d.as_of,
    sum(CASE WHEN m.txn_timestamp > d.as_of - to_milliseconds(CAST(604800000 AS BIGINT)) THEN CAST(round(m.amount * 100) AS HUGEINT) ELSE 0 END) AS recent_c,
    sum(CASE WHEN m.txn_timestamp <= d.as_of - to_milliseconds(CAST(604800000 AS BIGINT)) THEN CAST(round(m.amount * 100) AS HUGEINT) ELSE 0 END) AS earlier_c
  FROM flagged m JOIN days d ON m.txn_timestamp > d.as_of - to_milliseconds(CAST(1209600000 AS BIGINT)) AND m.txn_timestamp <= d.as_of
  WHERE m.discretionary GROUP BY ALL
),
batch AS (
  SELECT c.customer_id, d.as_of AS feature_timestamp,
    CAST(CASE WHEN dayofmonth(d.as_of AT TIME ZONE 'UTC') - c.expected_salary_day < 0 THEN 0
              ELSE dayofmonth(d.as_of AT TIME ZONE 'UTC') - c.expected_salary_day END AS INTEGER) AS salary_delay_days,
    CAST(CASE WHEN u.n IS NULL THEN NULL ELSE ((20 * u.s + u.n) // (2 * u.n)) / 10.0 END AS DECIMAL(5, 1))
      AS utility_payment_avg_delay_days,
    CAST(CASE WHEN t.earlier_c IS NULL OR t.earlier_c = 0 THEN NULL
              ELSE ((200 * t.recent_c + t.earlier_c) // (2 * t.earlier_c)) / 100.0 END AS DECIMAL(15, 2))
      AS discretionary_spend_trend
  FROM customers c CROSS JOIN days d
  LEFT JOIN utility u ON u.customer_id = c.customer_id AND u.as_of = d.as_of
  LEFT JOIN trend t ON t.customer_id = c.customer_id AND t.as_of = d.as_of
)
"""


def nightly_batch_features_sql(as_of_ms: int) -> str:
    return f"WITH {batch_features_cte([as_of_ms])} SELECT * FROM batch"


def utility_delay_sql(as_of_ms: int) -> str:
    return f"WITH {batch_features_cte([as_of_ms])} SELECT customer_id, utility_payment_avg_delay_days FROM batch"


def spend_trend_sql(as_of_ms: int) -> str:
    return f"WITH {batch_features_cte([as_of_ms])} SELECT customer_id, discretionary_spend_trend FROM batch"
