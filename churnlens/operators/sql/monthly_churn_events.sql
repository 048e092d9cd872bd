WITH u AS (SELECT DISTINCT * FROM customer_updates),
h AS (
  SELECT customer_id, CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS BIGINT) AS update_id, is_churned AS value, true AS is_raw FROM customers_raw
  UNION ALL SELECT customer_id, updated_at, update_id, is_churned, false FROM u WHERE is_churned IS NOT NULL
), w AS (
  SELECT *, lag(value) OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST, update_id NULLS FIRST) AS prev FROM h
), ev AS (
  SELECT strftime(updated_at, '%Y-%m') AS month, customer_id, prev = 0 AND value = 1 AS churn, prev = 1 AND value = 0 AS ret
  FROM w WHERE NOT is_raw AND ((prev = 0 AND value = 1) OR (prev = 1 AND value = 0))
)
SELECT month, CAST(count(*) FILTER (WHERE churn) AS BIGINT) AS churn_events,
  CAST(count(*) FILTER (WHERE ret) AS BIGINT) AS returns, CAST(count(DISTINCT customer_id) AS BIGINT) AS accounts
FROM ev GROUP BY month ORDER BY month
