-- Versions of each account: values carried forward over all moments, kept
-- where any of the four differs from the moment before.
WITH u AS (SELECT DISTINCT * FROM customer_updates),
h AS (
  SELECT customer_id, CAST(NULL AS TIMESTAMP) AS moment, CAST(NULL AS BIGINT) AS update_id, plan, city, age, is_churned FROM customers_raw
  UNION ALL SELECT customer_id, updated_at, update_id, plan, city, age, is_churned FROM u
), f AS (
  SELECT customer_id, moment, update_id, last_value(plan IGNORE NULLS) OVER w AS plan, last_value(city IGNORE NULLS) OVER w AS city,
    last_value(age IGNORE NULLS) OVER w AS age, last_value(is_churned IGNORE NULLS) OVER w AS is_churned,
    row_number() OVER (PARTITION BY customer_id, moment ORDER BY update_id DESC) AS back
  FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY moment NULLS FIRST, update_id NULLS FIRST ROWS UNBOUNDED PRECEDING)
), p AS (
  SELECT *, row_number() OVER o AS i, lag(plan) OVER o AS plan0, lag(city) OVER o AS city0, lag(age) OVER o AS age0, lag(is_churned) OVER o AS churned0
  FROM f WHERE back = 1 WINDOW o AS (PARTITION BY customer_id ORDER BY moment NULLS FIRST)
)
SELECT customer_id, CAST(row_number() OVER v AS INTEGER) AS version, moment AS valid_from, lead(moment) OVER v AS valid_to, plan, city, age, is_churned
FROM p WHERE i = 1 OR plan IS DISTINCT FROM plan0 OR city IS DISTINCT FROM city0 OR age IS DISTINCT FROM age0 OR is_churned IS DISTINCT FROM churned0
WINDOW v AS (PARTITION BY customer_id ORDER BY moment NULLS FIRST)
