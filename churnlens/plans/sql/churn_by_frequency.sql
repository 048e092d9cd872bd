WITH cnt AS (SELECT customer_id, count(*) AS n FROM clean_transactions GROUP BY customer_id),
acc AS (
  SELECT c.customer_id, c.is_churned, coalesce(cnt.n, 0) AS n
  FROM clean_customers c LEFT JOIN cnt ON c.customer_id = cnt.customer_id
), cuts AS (
  SELECT quantile_cont(n, 0.25) AS c1, quantile_cont(n, 0.5) AS c2, quantile_cont(n, 0.75) AS c3 FROM acc
), b AS (
  SELECT CASE WHEN n <= c1 THEN 'Q1' WHEN n <= c2 THEN 'Q2' WHEN n <= c3 THEN 'Q3' ELSE 'Q4' END AS band, is_churned
  FROM acc, cuts
)
SELECT band, CAST(count(*) AS BIGINT) AS customers, CAST(sum(is_churned) AS BIGINT) AS churned,
  CAST((2000 * sum(is_churned) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS churn_rate_pct
FROM b GROUP BY band ORDER BY band
