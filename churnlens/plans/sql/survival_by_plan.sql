WITH e AS (SELECT customer_id, max(CAST(ended_on AS DATE)) AS e FROM cancellations GROUP BY customer_id),
t AS (
  SELECT plan, is_churned, date_diff('day', signup_date, CASE WHEN is_churned = 1 THEN e ELSE DATE '2024-01-01' END) AS d
  FROM clean_customers LEFT JOIN e USING (customer_id)
), days AS (SELECT plan, d, count(*) AS ended FROM t WHERE is_churned = 1 AND d IS NOT NULL GROUP BY plan, d),
risk AS (SELECT plan, d, ended, (SELECT count(*) FROM t WHERE t.plan = days.plan AND t.d >= days.d) AS at_risk FROM days)
SELECT plan, d AS tenure_day, at_risk, ended,
  (SELECT product(1 - CAST(x.ended AS DOUBLE) / x.at_risk) FROM risk x WHERE x.plan = risk.plan AND x.d <= risk.d) AS survival
FROM risk
