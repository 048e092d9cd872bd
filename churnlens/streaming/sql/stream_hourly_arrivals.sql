SELECT date_trunc('hour', ingested_at) AS window_start, CAST(count(*) AS BIGINT) AS rows_received,
  CAST(count(*) FILTER (WHERE ingested_at > CAST(CAST(txn_date AS DATE) AS TIMESTAMP) + INTERVAL 48 HOUR) AS BIGINT) AS late_rows,
  CAST(count(DISTINCT transaction_id) AS BIGINT) AS distinct_keys
FROM transactions_raw GROUP BY 1 ORDER BY 1
