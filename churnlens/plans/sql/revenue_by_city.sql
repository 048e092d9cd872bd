WITH pa AS (
  SELECT customer_id, count(*) AS n, sum(CAST(round(amount * 1000) AS BIGINT)) AS k
  FROM clean_transactions GROUP BY customer_id
), j AS (
  SELECT c.city, pa.n, pa.k FROM pa JOIN clean_customers c ON pa.customer_id = c.customer_id
)
SELECT city, CAST(count(*) AS BIGINT) AS customers,
  CAST((sum(k) + 5) // 10 AS DOUBLE) / 100 AS total_revenue,
  CAST((200 * sum(k) + 1000 * sum(n)) // (2000 * sum(n)) AS DOUBLE) / 100 AS avg_spend
FROM j GROUP BY city ORDER BY total_revenue DESC, city
