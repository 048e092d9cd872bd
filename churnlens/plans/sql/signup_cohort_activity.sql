WITH acc AS (
  SELECT customer_id, strftime(signup_date, '%Y-%m') AS cohort FROM clean_customers
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM acc GROUP BY cohort
), act AS (
  SELECT acc.cohort, t.txn_month, count(DISTINCT t.customer_id) AS active_customers
  FROM clean_transactions t JOIN acc ON t.customer_id = acc.customer_id
  GROUP BY acc.cohort, t.txn_month
)
SELECT act.cohort, act.txn_month, CAST(sizes.cohort_size AS BIGINT) AS cohort_size,
  CAST(act.active_customers AS BIGINT) AS active_customers,
  CAST((2000 * act.active_customers + sizes.cohort_size) // (2 * sizes.cohort_size) AS DOUBLE) / 10 AS active_pct
FROM act JOIN sizes ON act.cohort = sizes.cohort ORDER BY act.cohort, act.txn_month
