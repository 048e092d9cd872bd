-- Accounts whose churn flag contradicts corrections, cancellations or payments.
WITH u AS (SELECT customer_id, arg_max(is_churned, (updated_at, update_id)) AS f FROM customer_updates WHERE is_churned IS NOT NULL GROUP BY 1),
e AS (SELECT customer_id, max(ended_on::DATE) AS d FROM cancellations GROUP BY 1),
p AS (SELECT customer_id, max(txn_date) AS d FROM clean_transactions GROUP BY 1),
x AS (
  SELECT c.customer_id, c.is_churned, e.d AS last_ended_on, p.d AS last_txn_date, coalesce(u.f, c.is_churned) <> c.is_churned AS outdated_flag,
    c.is_churned = 1 AND e.d IS NULL AS no_cancellation, c.is_churned = 1 AND coalesce(p.d > e.d, false) AS paid_after_end,
    c.is_churned = 0 AND e.d IS NOT NULL AND NOT coalesce(p.d > e.d, false) AS not_flagged
  FROM customers_raw c LEFT JOIN u USING (customer_id) LEFT JOIN e USING (customer_id) LEFT JOIN p USING (customer_id)
)
SELECT * FROM x WHERE outdated_flag OR no_cancellation OR paid_after_end OR not_flagged
