SELECT CAST(grouping(plan) + 2 * grouping(age_group) + 4 * grouping(gender) + 8 * grouping(city) AS INTEGER) AS grouping_level,
  plan, age_group, gender, city,
  CAST(count(*) AS BIGINT) AS customers, CAST(sum(is_churned) AS BIGINT) AS churned,
  CAST((2000 * sum(is_churned) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS churn_rate_pct
FROM clean_customers GROUP BY CUBE (plan, age_group, gender, city)
