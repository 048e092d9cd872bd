SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT 'customers_raw' AS table_name, 'gender' AS column_name, gender AS value FROM customers_raw
  UNION ALL SELECT 'customers_raw', 'city', city FROM customers_raw
  UNION ALL SELECT 'customers_raw', 'plan', plan FROM customers_raw
  UNION ALL SELECT 'transactions_raw', 'product_type', product_type FROM transactions_raw
  UNION ALL SELECT 'transactions_raw', 'channel', channel FROM transactions_raw)
GROUP BY table_name, column_name, value
ORDER BY table_name, column_name, n_rows DESC, value
