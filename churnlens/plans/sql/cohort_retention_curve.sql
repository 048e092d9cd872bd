WITH a AS (
  SELECT customer_id, strftime(any_value(signup_date), '%Y-%m') AS cohort, date_trunc('month', min(txn_date)) AS f,
    date_trunc('month', max(txn_date)) AS l
  FROM clean_customers JOIN clean_transactions USING (customer_id) GROUP BY customer_id
), m AS (SELECT unnest(range(0, 1200)) AS month_no),
x AS (SELECT *, f + to_months(CAST(month_no AS INTEGER)) AS due FROM a, m WHERE month_no <= date_diff('month', f, (SELECT max(l) FROM a)))
SELECT cohort, month_no, count(*) AS eligible, count(*) FILTER (l >= due) AS retained,
  CAST((2000 * count(*) FILTER (l >= due) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS retained_pct
FROM x GROUP BY cohort, month_no
