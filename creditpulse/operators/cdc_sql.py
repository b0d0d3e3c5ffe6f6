"""DuckDB statements for the change-log queries."""

CHANGES_CTE = r"""
valid AS (
  SELECT msg_partition, msg_offset, CASE WHEN coalesce(json_valid(msg_value), false) THEN msg_value END AS j
  FROM cdc_messages
),
env AS (
  SELECT msg_partition, msg_offset, j, json_extract_string(j, '$.op') AS op,
         json_type(j, '$.source.lsn') AS lsn_type
  FROM valid WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
changes AS (
  SELECT CAST(json_extract(j, '$.source.lsn') AS BIGINT) AS lsn, op,
    CAST(json_extract(j, '$.before.id') AS BIGINT) AS b_id, json_extract_string(j, '$.before.name') AS b_name,
    json_extract_string(j, '$.before.email') AS b_email,
    TRY_CAST(json_extract_string(j, '$.before.created_at') AS TIMESTAMPTZ) AS b_created_at,
    TRY_CAST(json_extract_string(j, '$.before.updated_at') AS TIMESTAMPTZ) AS b_updated_at,
    CAST(json_extract(j, '$.after.id') AS BIGINT) AS a_id, json_extract_string(j, '$.after.name') AS a_name,
    json_extract_string(j, '$.after.email') AS a_email,
    TRY_CAST(json_extract_string(j, '$.after.created_at') AS TIMESTAMPTZ) AS a_created_at,
    TRY_CAST(json_extract_string(j, '$.after.updated_at') AS TIMESTAMPTZ) AS a_updated_at
  FROM env
  WHERE op IN ('c', 'r', 'u', 'd') AND lsn_type IN ('UBIGINT', 'BIGINT')
  QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(j, '$.source.lsn') AS BIGINT)
                             ORDER BY msg_partition, msg_offset) = 1
),
decoded AS (
  SELECT lsn, op, -1 AS sign, b_id AS id, b_name AS name, b_email AS email, b_created_at AS created_at,
         b_updated_at AS updated_at FROM changes WHERE op IN ('d', 'u')
  UNION ALL
  SELECT lsn, op, 1 AS sign, a_id, a_name, a_email, a_created_at, a_updated_at FROM changes WHERE op IN ('c', 'r', 'u')
)
"""

DECODE_CDC_SQL = f"""
WITH {CHANGES_CTE}
SELECT lsn, op, CAST(sign AS INTEGER) AS sign, id, name, email, created_at, updated_at FROM decoded
"""

CDC_CURRENT_STATE_SQL = f"""
WITH {CHANGES_CTE},
last AS (
  SELECT CASE WHEN op = 'd' THEN b_id ELSE a_id END AS id, * FROM changes
  QUALIFY row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN b_id ELSE a_id END ORDER BY lsn DESC) = 1
)
SELECT id, a_name AS name, a_email AS email, a_created_at AS created_at, a_updated_at AS updated_at
FROM last WHERE op <> 'd' AND id IS NOT NULL
"""

CUSTOMERS_CREATED_30S_SQL = f"""
WITH {CHANGES_CTE},
w AS (
  SELECT (epoch_us(created_at) // 30000000) * 30000000 AS start_us, sum(sign) AS n
  FROM decoded WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT to_timestamp(0) + to_microseconds(start_us) AS window_start,
       to_timestamp(0) + to_microseconds(start_us + 30000000) AS window_end, CAST(n AS BIGINT) AS customers_created
FROM w WHERE n <> 0
"""

CUSTOMERS_PER_MINUTE_SQL = """
SELECT CAST((epoch_us(created_at) // 60000000) * 60000 AS BIGINT) AS window_start_ms, count(*) AS customer_count
FROM app_customers WHERE created_at IS NOT NULL GROUP BY 1
"""
