WITH pa AS (
  SELECT customer_id, count(*) AS n, sum(CAST(round(amount * 1000) AS BIGINT)) AS k
  FROM clean_transactions GROUP BY customer_id
)
SELECT c.customer_id, c.city, c.plan, CAST(pa.n AS BIGINT) AS txns,
  CAST((pa.k + 5) // 10 AS DOUBLE) / 100 AS total_spend
FROM pa JOIN clean_customers c ON pa.customer_id = c.customer_id
ORDER BY pa.k DESC, c.customer_id LIMIT 10
