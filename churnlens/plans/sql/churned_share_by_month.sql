WITH a AS (
  SELECT DISTINCT t.txn_month, t.customer_id, c.is_churned
  FROM clean_transactions t JOIN clean_customers c ON t.customer_id = c.customer_id
)
SELECT txn_month, CAST(count(*) AS BIGINT) AS active_customers, CAST(sum(is_churned) AS BIGINT) AS churned,
  CAST((2000 * sum(is_churned) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS churn_rate_pct
FROM a GROUP BY txn_month ORDER BY txn_month
