SELECT CAST(count(*) AS BIGINT) AS rows_seen,
  CAST(count(*) - count(DISTINCT transaction_id) AS BIGINT) AS surplus_copies,
  CAST(count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS BIGINT) AS missing_amounts,
  CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amounts,
  CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS missing_product_types,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customers_raw c WHERE c.customer_id = t.customer_id)) AS BIGINT) AS orphan_rows
FROM transactions_raw t
