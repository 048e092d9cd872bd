WITH d AS (SELECT DISTINCT customer_id, txn_date FROM clean_transactions),
g AS (
  SELECT customer_id, max(gap) AS max_gap, count(*) AS days FROM (
    SELECT customer_id, date_diff('day', lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date), txn_date) AS gap
    FROM d) GROUP BY customer_id
), b AS (
  SELECT c.is_churned,
    CASE WHEN g.days IS NULL THEN 'none' WHEN g.days = 1 THEN 'single'
         WHEN g.max_gap BETWEEN 0 AND 30 THEN '0-30' WHEN g.max_gap BETWEEN 31 AND 90 THEN '31-90'
         WHEN g.max_gap BETWEEN 91 AND 180 THEN '91-180' WHEN g.max_gap >= 181 THEN '181+' END AS gap_band
  FROM clean_customers c LEFT JOIN g ON c.customer_id = g.customer_id
)
SELECT gap_band, CAST(count(*) AS BIGINT) AS customers, CAST(sum(is_churned) AS BIGINT) AS churned,
  CAST((2000 * sum(is_churned) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS churn_rate_pct
FROM b GROUP BY gap_band
