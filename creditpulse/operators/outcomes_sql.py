"""DuckDB statements for the effect of outreach and for changes of the stored features."""

from __future__ import annotations

from creditpulse.operators.store_sql import FEATURES
from creditpulse.operators.transactions_sql import daily_panel_sql


def intervention_effect_sql(first_day: str, last_day: str) -> str:
    """Every contacted customer held against each of its peers; all contacts lie between the two days."""
    return f"""
WITH panel AS ({daily_panel_sql(first_day, last_day)}),
scored AS (
  SELECT customer_id, snapshot_date AS d, CAST(trunc(CAST(850 AS DOUBLE) - CAST(550 AS DOUBLE) * least(1, greatest(0,
      CAST(0.10 AS DOUBLE) + CAST(weighted_lending_risk_7d AS DOUBLE) * CAST(0.15 AS DOUBLE)
      + CAST(atm_withdrawals_count_7d AS DOUBLE) * CAST(0.02 AS DOUBLE)
      + CAST(failed_autodebits_count_7d AS DOUBLE) * CAST(0.20 AS DOUBLE)
      + coalesce(greatest(day(snapshot_date) - expected_salary_day, 0), 0) * CAST(0.05 AS DOUBLE)))) AS INTEGER) AS score
  FROM panel JOIN customers USING (customer_id)
),
contacts AS (SELECT customer_id, CAST(triggered_at AT TIME ZONE 'UTC' AS DATE) AS d FROM interventions),
trouble AS (SELECT DISTINCT customer_id, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS d FROM credit_outcomes),
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM contacts c WHERE c.customer_id = s.customer_id AND c.d BETWEEN s.d - 30 AND s.d + 30) AS contacted,
    CAST(EXISTS (SELECT 1 FROM trouble t WHERE t.customer_id = s.customer_id AND t.d BETWEEN s.d + 1 AND s.d + 30) AS INTEGER) AS bad
  FROM scored s
),
pairs AS (
  SELECT i.intervention_id, i.intervention_type, own.bad, avg(peer.bad) AS peers_bad
  FROM interventions i
  JOIN judged own ON own.customer_id = i.customer_id AND own.d = CAST(i.triggered_at AT TIME ZONE 'UTC' AS DATE)
  LEFT JOIN judged peer ON peer.d = own.d AND peer.score = own.score AND NOT peer.contacted
  GROUP BY ALL
)
SELECT intervention_type, count(*) AS interventions, count(peers_bad) AS matched,
       avg(bad) FILTER (peers_bad IS NOT NULL) AS bad_rate, avg(peers_bad) AS peer_bad_rate
FROM pairs GROUP BY 1
"""


def feature_drift_sql() -> str:
    """Shares of values up to each value, in the week and in the four weeks before it."""
    values = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, week_start, CAST({c} AS DOUBLE) AS v FROM h WHERE coalesce({', '.join(columns)}) IS NOT NULL"
        for columns in FEATURES.values() for c in columns)
    return f"""
WITH h AS (
  SELECT DISTINCT *, CAST(date_trunc('week', CAST(feature_timestamp AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start
  FROM feature_history
),
long AS ({values}),
weeks AS (
  SELECT feature, week_start, count(*) AS vectors, 1 - count(v) / count(*) AS null_share, avg(v) AS mean_value
  FROM long GROUP BY 1, 2
),
used AS (
  SELECT w.feature, w.week_start, l.v, CAST(l.week_start = w.week_start AS INTEGER) AS own
  FROM weeks w JOIN long l ON l.feature = w.feature AND l.week_start BETWEEN w.week_start - 28 AND w.week_start
  WHERE l.v IS NOT NULL
),
shares AS (
  SELECT feature, week_start, sum(own) OVER upto / nullif(sum(own) OVER whole, 0)
      - sum(1 - own) OVER upto / nullif(sum(1 - own) OVER whole, 0) AS distance
  FROM used WINDOW upto AS (PARTITION BY feature, week_start ORDER BY v), whole AS (PARTITION BY feature, week_start)
),
drifts AS (SELECT feature, week_start, max(abs(distance)) AS drift FROM shares GROUP BY 1, 2)
SELECT feature, week_start, vectors, null_share, mean_value, drift FROM weeks LEFT JOIN drifts USING (feature, week_start)
"""
