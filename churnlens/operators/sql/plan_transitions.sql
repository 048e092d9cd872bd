WITH u AS (SELECT DISTINCT * FROM customer_updates),
h AS (
  SELECT customer_id, CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS BIGINT) AS update_id, plan AS value, true AS is_raw FROM customers_raw
  UNION ALL SELECT customer_id, updated_at, update_id, plan, false FROM u WHERE plan IS NOT NULL
), w AS (
  SELECT *, lag(value) OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST, update_id NULLS FIRST) AS prev FROM h
)
SELECT prev AS from_plan, value AS to_plan, CAST(count(*) AS BIGINT) AS n_changes,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS accounts
FROM w WHERE NOT is_raw AND value IS DISTINCT FROM prev
GROUP BY prev, value ORDER BY prev NULLS FIRST, value
