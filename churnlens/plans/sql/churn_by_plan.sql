SELECT plan, CAST(count(*) AS BIGINT) AS total_customers, CAST(sum(is_churned) AS BIGINT) AS churned,
  CAST((2000 * sum(is_churned) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS churn_rate_pct
FROM clean_customers GROUP BY plan ORDER BY churn_rate_pct DESC, plan
