WITH per AS (SELECT customer_id, channel, count(*) AS n FROM clean_transactions GROUP BY customer_id, channel),
best AS (
  SELECT customer_id, channel AS primary_channel FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel) AS rn FROM per) WHERE rn = 1
), acc AS (
  SELECT b.primary_channel, c.is_churned FROM best b JOIN clean_customers c ON b.customer_id = c.customer_id
)
SELECT primary_channel, CAST(count(*) AS BIGINT) AS customers, CAST(sum(is_churned) AS BIGINT) AS churned,
  CAST((2000 * sum(is_churned) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS churn_rate_pct
FROM acc GROUP BY primary_channel ORDER BY primary_channel
