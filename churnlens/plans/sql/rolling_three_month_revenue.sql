WITH m AS (
  SELECT txn_month, CAST(substr(txn_month, 1, 4) AS INTEGER) * 12 + CAST(substr(txn_month, 6, 2) AS INTEGER) - 1 AS idx,
         sum(CAST(round(amount * 1000) AS BIGINT)) AS k
  FROM clean_transactions GROUP BY txn_month
)
SELECT a.txn_month, CAST(a.k AS DOUBLE) / 1000 AS revenue,
  CAST((SELECT sum(b.k) FROM m b WHERE b.idx BETWEEN a.idx - 2 AND a.idx) AS DOUBLE) / 1000 AS revenue_3m
FROM m a ORDER BY a.txn_month
