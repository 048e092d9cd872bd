WITH pa AS (
  SELECT t.customer_id, sum(CAST(round(t.amount * 1000) AS BIGINT)) AS k
  FROM clean_transactions t JOIN clean_customers c ON t.customer_id = c.customer_id
  GROUP BY t.customer_id
), r AS (
  SELECT k, row_number() OVER (ORDER BY k DESC, customer_id) AS rnk, count(*) OVER () AS n,
         sum(k) OVER () AS total
  FROM pa
)
SELECT CAST(ceil(10.0 * rnk / n) AS INTEGER) AS decile, CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(k) AS DOUBLE) / 1000 AS revenue,
  CAST(sum(k) AS DOUBLE) * 100 / CAST(any_value(total) AS DOUBLE) AS revenue_share_pct
FROM r GROUP BY 1 ORDER BY 1
