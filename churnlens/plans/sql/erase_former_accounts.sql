-- Rows of each stored table before and after the erasure of accounts that left before 2023.
WITH gone AS (
  SELECT customer_id FROM customers_raw
  WHERE is_churned = 1 AND customer_id IN (SELECT customer_id FROM cancellations GROUP BY 1 HAVING max(ended_on::DATE) < DATE '2023-01-01')
),
held AS (
  SELECT 'customers_raw' AS table_name, customer_id FROM customers_raw
  UNION ALL SELECT 'transactions_raw', customer_id FROM transactions_raw
  UNION ALL SELECT 'customer_updates', customer_id FROM customer_updates
  UNION ALL SELECT 'cancellations', customer_id FROM cancellations
  UNION ALL SELECT 'customers', customer_id FROM clean_customers
  UNION ALL SELECT 'transactions', customer_id FROM clean_transactions
)
SELECT t.table_name, count(h.table_name) AS rows_before, count(g.customer_id) AS rows_erased,
  count(h.table_name) - count(g.customer_id) AS rows_after
FROM (VALUES ('customers_raw'), ('transactions_raw'), ('customer_updates'), ('cancellations'), ('customers'), ('transactions')) t(table_name)
LEFT JOIN held h USING (table_name) LEFT JOIN (SELECT DISTINCT customer_id FROM gone) g USING (customer_id)
GROUP BY t.table_name
