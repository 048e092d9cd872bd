WITH seg AS (
  SELECT 'plan' AS dimension, plan AS segment, count(*) AS n, sum(is_churned) AS ch FROM clean_customers GROUP BY plan
  UNION ALL
  SELECT 'age_group', age_group, count(*), sum(is_churned) FROM clean_customers GROUP BY age_group
), r AS (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY CAST(ch AS DOUBLE) / n DESC, segment NULLS FIRST) AS rn FROM seg
)
SELECT dimension, segment, CAST(n AS BIGINT) AS customers,
  CAST((2000 * ch + n) // (2 * n) AS DOUBLE) / 10 AS churn_rate_pct
FROM r WHERE rn = 1 ORDER BY dimension = 'age_group'
