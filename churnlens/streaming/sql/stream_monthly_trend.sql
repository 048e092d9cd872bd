SELECT strftime(CAST(txn_date AS DATE), '%Y-%m') AS txn_month, CAST(count(*) AS BIGINT) AS transactions,
  coalesce(CAST(sum(CAST(round(CASE WHEN isnan(amount) THEN NULL ELSE amount END * 1000) AS BIGINT)) AS DOUBLE) / 1000, 0.0) AS amount_total,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM first_copies GROUP BY 1 ORDER BY 1
