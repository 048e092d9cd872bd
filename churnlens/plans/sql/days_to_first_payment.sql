WITH f AS (SELECT customer_id, min(txn_date) AS first_txn_date FROM clean_transactions GROUP BY customer_id)
SELECT c.customer_id, c.signup_date, f.first_txn_date,
  CAST(date_diff('day', c.signup_date, f.first_txn_date) AS INTEGER) AS days, c.is_churned
FROM clean_customers c JOIN f ON c.customer_id = f.customer_id
