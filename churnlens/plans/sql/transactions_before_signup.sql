SELECT c.customer_id, c.signup_date, min(t.txn_date) AS first_txn_date,
  CAST(count(*) FILTER (WHERE t.txn_date < c.signup_date) AS BIGINT) AS n_before
FROM clean_transactions t JOIN clean_customers c ON t.customer_id = c.customer_id
GROUP BY c.customer_id, c.signup_date
HAVING count(*) FILTER (WHERE t.txn_date < c.signup_date) > 0
