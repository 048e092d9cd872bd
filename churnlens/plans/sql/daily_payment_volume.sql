SELECT txn_date, CAST(count(*) AS BIGINT) AS transactions,
  CAST(sum(CAST(round(amount * 1000) AS BIGINT)) AS DOUBLE) / 1000 AS revenue,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM clean_transactions GROUP BY txn_date ORDER BY txn_date
