-- Active accounts on the first of each month, as known then, and whether they left within 90 days.
WITH s AS (SELECT unnest(generate_series(DATE '2022-04-01', DATE '2023-10-01', INTERVAL 1 MONTH))::DATE AS s),
e AS (SELECT customer_id, ended_on::DATE AS d FROM cancellations),
t AS (SELECT c.customer_id, c.txn_date AS d, c.amount, f.ingested_at FROM clean_transactions c JOIN first_copies f USING (transaction_id)),
ends AS (SELECT s, customer_id, max(d) FILTER (d < s) AS ended, bool_or(d BETWEEN s AND s + 89) AS leaves FROM s, e GROUP BY ALL),
paid AS (SELECT s, customer_id, max(d) AS last, count(*) FILTER (d >= s - 90) AS n, sum(amount) FILTER (d >= s - 90) AS a FROM s JOIN t ON d < s AND ingested_at < s GROUP BY ALL),
plans AS (SELECT s, customer_id, arg_max(plan, (updated_at, update_id)) AS plan FROM s JOIN customer_updates u ON updated_at < s WHERE plan IS NOT NULL GROUP BY ALL)
SELECT s.s AS snapshot, c.customer_id, coalesce(plans.plan, c.plan) AS plan, s.s - c.signup_date AS tenure_days,
  coalesce(paid.n, 0) AS payments_90d, coalesce(paid.a, 0) AS spend_90d, s.s - paid.last AS days_since_payment, coalesce(ends.leaves, false)::INT AS left_90d
FROM s CROSS JOIN clean_customers c
LEFT JOIN ends ON ends.s = s.s AND ends.customer_id = c.customer_id
LEFT JOIN paid ON paid.s = s.s AND paid.customer_id = c.customer_id
LEFT JOIN plans ON plans.s = s.s AND plans.customer_id = c.customer_id
WHERE c.signup_date < s.s AND (ends.ended IS NULL OR paid.last > ends.ended)
  AND NOT (c.is_churned = 1 AND c.customer_id NOT IN (SELECT customer_id FROM e))
