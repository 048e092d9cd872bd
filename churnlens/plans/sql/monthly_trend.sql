SELECT txn_month, CAST(count(*) AS BIGINT) AS transactions,
  CAST((sum(CAST(round(amount * 1000) AS BIGINT)) + 5) // 10 AS DOUBLE) / 100 AS total_revenue,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM clean_transactions GROUP BY txn_month ORDER BY txn_month LIMIT 12
