SELECT product_type, CAST(count(*) AS BIGINT) AS txns,
  CAST((sum(CAST(round(amount * 1000) AS BIGINT)) + 5) // 10 AS DOUBLE) / 100 AS revenue
FROM clean_transactions GROUP BY product_type ORDER BY revenue DESC, product_type
