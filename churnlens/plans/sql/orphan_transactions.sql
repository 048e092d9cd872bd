SELECT t.customer_id,
  EXISTS (SELECT 1 FROM customers_raw r WHERE r.customer_id = t.customer_id) AS in_raw,
  CAST(count(*) AS BIGINT) AS txns,
  CAST(sum(CAST(round(t.amount * 1000) AS BIGINT)) AS DOUBLE) / 1000 AS amount
FROM clean_transactions t
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = t.customer_id)
GROUP BY t.customer_id
