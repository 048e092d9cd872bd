SELECT c.plan, t.product_type, count(*) AS txns, count(DISTINCT t.customer_id) AS customers, sum(t.amount) AS revenue
FROM clean_customers c JOIN clean_transactions t ON c.customer_id = t.customer_id GROUP BY c.plan, t.product_type
