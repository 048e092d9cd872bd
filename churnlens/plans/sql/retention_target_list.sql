WITH seg AS (
  SELECT 'plan' AS dim, plan AS s, avg(is_churned) AS r FROM clean_customers GROUP BY plan
  UNION ALL SELECT 'age_group', age_group, avg(is_churned) FROM clean_customers GROUP BY age_group
), worst AS (SELECT dim, s FROM seg QUALIFY row_number() OVER (PARTITION BY dim ORDER BY r DESC, s NULLS FIRST) = 1),
n AS (SELECT customer_id, count(*) AS n FROM clean_transactions GROUP BY customer_id),
a AS (SELECT c.*, coalesce(n, 0) AS txn_count FROM clean_customers c LEFT JOIN n USING (customer_id)),
x AS (
  SELECT customer_id, plan, age_group, txn_count, is_churned,
    coalesce(plan = (SELECT s FROM worst WHERE dim = 'plan'), false) AS risk_plan,
    coalesce(age_group = (SELECT s FROM worst WHERE dim = 'age_group'), false) AS risk_age_group,
    txn_count <= (SELECT quantile_cont(txn_count, 0.25) FROM a) AS low_activity
  FROM a
)
SELECT customer_id, plan, age_group, txn_count, risk_plan, risk_age_group, low_activity,
  CAST(risk_plan AS INT) + CAST(risk_age_group AS INT) + CAST(low_activity AS INT) AS reasons
FROM x WHERE is_churned = 0 AND (risk_plan OR risk_age_group OR low_activity)
