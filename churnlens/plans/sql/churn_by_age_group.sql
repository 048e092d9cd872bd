SELECT age_group, CAST(count(*) AS BIGINT) AS customers, CAST(sum(is_churned) AS BIGINT) AS churned,
  CAST((2000 * sum(is_churned) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS churn_rate_pct
FROM clean_customers GROUP BY age_group ORDER BY age_group NULLS FIRST
