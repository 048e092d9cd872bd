WITH s AS (
  SELECT customer_id, count(*) AS n, sum(CAST(round(amount * 1000) AS BIGINT)) AS k,
         min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date,
         count(DISTINCT txn_month) AS months
  FROM clean_transactions GROUP BY customer_id
)
SELECT c.customer_id, c.plan, c.age_group, c.city, c.is_churned, c.tenure_days,
  CAST(coalesce(s.n, 0) AS BIGINT) AS txn_count,
  coalesce(CAST(s.k AS DOUBLE) / 1000, 0.0) AS total_spend,
  CAST(s.k AS DOUBLE) / CAST(s.n * 1000 AS DOUBLE) AS avg_amount,
  s.first_txn_date, s.last_txn_date,
  CAST(coalesce(s.months, 0) AS BIGINT) AS active_months
FROM clean_customers c LEFT JOIN s ON c.customer_id = s.customer_id
