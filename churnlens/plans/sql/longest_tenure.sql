SELECT customer_id, city, plan, tenure_days FROM clean_customers
ORDER BY tenure_days DESC, customer_id LIMIT 10
