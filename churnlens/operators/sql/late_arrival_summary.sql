WITH f AS (
  SELECT strftime(CAST(txn_date AS DATE), '%Y-%m') AS txn_month,
         date_diff('microsecond', CAST(CAST(txn_date AS DATE) AS TIMESTAMP), ingested_at) AS lag_us
  FROM first_copies
)
SELECT txn_month, CAST(count(*) AS BIGINT) AS first_copies,
  CAST(count(*) FILTER (WHERE lag_us > CAST(48 AS BIGINT) * 3600 * 1000000) AS BIGINT) AS late_rows,
  CAST(trunc(max(lag_us) / (86400.0 * 1000000)) AS INTEGER) AS max_lag_days
FROM f GROUP BY txn_month ORDER BY txn_month
