WITH e AS (SELECT customer_id, max(CAST(ended_on AS DATE)) AS e FROM cancellations GROUP BY customer_id),
t AS (
  SELECT plan, is_churned, date_diff('day', signup_date, CASE WHEN is_churned = 1 THEN e ELSE DATE '2024-01-01' END) / 30.0 AS months
  FROM clean_customers LEFT JOIN e USING (customer_id)
), rate AS (
  SELECT plan, sum(is_churned) / nullif(CAST(sum(months) AS DOUBLE), 0) AS r FROM t WHERE months IS NOT NULL GROUP BY plan
), paid AS (SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18, 3))) AS DOUBLE) AS s FROM clean_transactions GROUP BY customer_id),
v AS (
  SELECT c.customer_id, c.plan, c.is_churned, coalesce(s, 0.0) AS rev, r,
    coalesce(s, 0.0) / greatest(1, date_diff('day', greatest(signup_date, DATE '2022-01-01'), DATE '2024-01-01') / 30.0) AS spend
  FROM clean_customers c LEFT JOIN paid USING (customer_id) LEFT JOIN rate ON rate.plan = c.plan
), x AS (SELECT *, CASE WHEN is_churned = 1 THEN 0.0 ELSE spend / nullif(r, 0) END AS expected FROM v)
SELECT customer_id, plan, is_churned, rev AS revenue_to_date, spend AS monthly_spend, r AS monthly_churn_rate,
  expected AS expected_revenue, rev + expected AS lifetime_value
FROM x
