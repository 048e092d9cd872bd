WITH l AS (SELECT customer_id, max(txn_date) AS d FROM clean_transactions GROUP BY customer_id),
acc AS (
  SELECT c.is_churned, strftime(l.d, '%Y-%m') AS last_month
  FROM clean_customers c LEFT JOIN l ON c.customer_id = l.customer_id
)
SELECT last_month, CAST(count(*) AS BIGINT) AS customers, CAST(sum(is_churned) AS BIGINT) AS churned,
  CAST((2000 * sum(is_churned) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS churn_rate_pct
FROM acc GROUP BY last_month ORDER BY last_month NULLS FIRST
