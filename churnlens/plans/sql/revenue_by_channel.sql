SELECT channel, CAST(count(*) AS BIGINT) AS txns,
  CAST((sum(CAST(round(amount * 1000) AS BIGINT)) + 5) // 10 AS DOUBLE) / 100 AS revenue,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM clean_transactions GROUP BY channel ORDER BY revenue DESC, channel
