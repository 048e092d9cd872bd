SELECT t.txn_month, c.plan, CAST(count(*) AS BIGINT) AS transactions,
  CAST((sum(CAST(round(t.amount * 1000) AS BIGINT)) + 5) // 10 AS DOUBLE) / 100 AS revenue,
  CAST(count(DISTINCT t.customer_id) AS BIGINT) AS customers
FROM clean_transactions t JOIN clean_customers c ON t.customer_id = c.customer_id
GROUP BY t.txn_month, c.plan ORDER BY t.txn_month, c.plan
