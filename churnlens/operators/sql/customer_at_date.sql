-- Accounts as they stood at 2023-01-01: only corrections made before it apply.
WITH u AS (SELECT DISTINCT * FROM customer_updates WHERE updated_at < TIMESTAMP '2023-01-01 00:00:00'),
ids AS (SELECT customer_id FROM customers_raw UNION SELECT customer_id FROM u),
lp AS (SELECT customer_id, plan FROM (SELECT customer_id, plan, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM u WHERE plan IS NOT NULL) WHERE rn = 1),
lc AS (SELECT customer_id, city FROM (SELECT customer_id, city, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM u WHERE city IS NOT NULL) WHERE rn = 1),
la AS (SELECT customer_id, age FROM (SELECT customer_id, age, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM u WHERE age IS NOT NULL) WHERE rn = 1),
lf AS (SELECT customer_id, is_churned FROM (SELECT customer_id, is_churned, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM u WHERE is_churned IS NOT NULL) WHERE rn = 1)
SELECT ids.customer_id, coalesce(la.age, r.age) AS age, r.gender, coalesce(lc.city, r.city) AS city,
  r.signup_date, coalesce(lp.plan, r.plan) AS plan, coalesce(lf.is_churned, r.is_churned) AS is_churned
FROM ids
LEFT JOIN customers_raw r ON r.customer_id = ids.customer_id
LEFT JOIN lp ON lp.customer_id = ids.customer_id
LEFT JOIN lc ON lc.customer_id = ids.customer_id
LEFT JOIN la ON la.customer_id = ids.customer_id
LEFT JOIN lf ON lf.customer_id = ids.customer_id
