WITH per AS (
  SELECT customer_id, sum(CAST(round(amount * 1000) AS BIGINT)) AS k,
         sum(CASE WHEN product_type = 'Refund' THEN CAST(round(amount * 1000) AS BIGINT) ELSE 0 END) AS rk
  FROM clean_transactions GROUP BY customer_id
), j AS (
  SELECT c.plan, per.k, per.rk FROM per JOIN clean_customers c ON per.customer_id = c.customer_id
)
SELECT plan, CAST(count(*) AS BIGINT) AS customers,
  CAST((sum(k) + 5) // 10 AS DOUBLE) / 100 AS revenue,
  CAST((sum(rk) + 5) // 10 AS DOUBLE) / 100 AS refunds,
  CASE WHEN sum(k) > 0 THEN CAST((2000 * sum(rk) + sum(k)) // (2 * sum(k)) AS DOUBLE) / 10 END AS refund_share_pct
FROM j GROUP BY plan ORDER BY refund_share_pct DESC, plan
