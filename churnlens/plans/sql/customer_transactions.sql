SELECT t.transaction_id, t.customer_id, t.txn_date, t.amount, t.product_type, t.channel, t.txn_month,
  c.plan, c.city, c.age_group, c.is_churned
FROM clean_transactions t JOIN clean_customers c ON t.customer_id = c.customer_id
