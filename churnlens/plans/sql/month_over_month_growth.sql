WITH m AS (
  SELECT txn_month, CAST(substr(txn_month, 1, 4) AS INTEGER) * 12 + CAST(substr(txn_month, 6, 2) AS INTEGER) - 1 AS idx,
         sum(CAST(round(amount * 1000) AS BIGINT)) AS k, count(DISTINCT customer_id) AS active
  FROM clean_transactions GROUP BY txn_month
)
SELECT a.txn_month, CAST(a.k AS DOUBLE) / 1000 AS revenue, CAST(a.active AS BIGINT) AS active_customers,
  CAST(p.k AS DOUBLE) / 1000 AS prev_revenue,
  CASE WHEN p.k <> 0 THEN CAST(a.k - p.k AS DOUBLE) * 100 / CAST(p.k AS DOUBLE) END AS growth_pct
FROM m a LEFT JOIN m p ON p.idx = a.idx - 1 ORDER BY a.txn_month
