SELECT customer_id, plan, city, is_churned, tenure_days FROM clean_customers c
WHERE NOT EXISTS (SELECT 1 FROM clean_transactions t WHERE t.customer_id = c.customer_id)
