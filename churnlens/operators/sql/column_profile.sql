SELECT table_name, column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null,
       CAST(n_distinct AS BIGINT) AS n_distinct FROM (
  SELECT 1 AS t, 1 AS p, 'customers_raw' AS table_name, 'customer_id' AS column_name, count(*) AS n_rows, count(*) - count(customer_id) AS n_null, count(DISTINCT customer_id) AS n_distinct FROM customers_raw
  UNION ALL SELECT 1, 2, 'customers_raw', 'age', count(*), count(*) - count(age), count(DISTINCT age) FROM customers_raw
  UNION ALL SELECT 1, 3, 'customers_raw', 'gender', count(*), count(*) - count(gender), count(DISTINCT gender) FROM customers_raw
  UNION ALL SELECT 1, 4, 'customers_raw', 'city', count(*), count(*) - count(city), count(DISTINCT city) FROM customers_raw
  UNION ALL SELECT 1, 5, 'customers_raw', 'signup_date', count(*), count(*) - count(signup_date), count(DISTINCT signup_date) FROM customers_raw
  UNION ALL SELECT 1, 6, 'customers_raw', 'plan', count(*), count(*) - count(plan), count(DISTINCT plan) FROM customers_raw
  UNION ALL SELECT 1, 7, 'customers_raw', 'is_churned', count(*), count(*) - count(is_churned), count(DISTINCT is_churned) FROM customers_raw
  UNION ALL SELECT 2, 1, 'transactions_raw', 'transaction_id', count(*), count(*) - count(transaction_id), count(DISTINCT transaction_id) FROM transactions_raw
  UNION ALL SELECT 2, 2, 'transactions_raw', 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id) FROM transactions_raw
  UNION ALL SELECT 2, 3, 'transactions_raw', 'txn_date', count(*), count(*) - count(txn_date), count(DISTINCT txn_date) FROM transactions_raw
  UNION ALL SELECT 2, 4, 'transactions_raw', 'amount', count(*), count(*) FILTER (WHERE amount IS NULL OR isnan(amount)), count(DISTINCT CASE WHEN isnan(amount) THEN NULL ELSE amount END) FROM transactions_raw
  UNION ALL SELECT 2, 5, 'transactions_raw', 'product_type', count(*), count(*) - count(product_type), count(DISTINCT product_type) FROM transactions_raw
  UNION ALL SELECT 2, 6, 'transactions_raw', 'channel', count(*), count(*) - count(channel), count(DISTINCT channel) FROM transactions_raw
  UNION ALL SELECT 2, 7, 'transactions_raw', 'ingest_seq', count(*), count(*) - count(ingest_seq), count(DISTINCT ingest_seq) FROM transactions_raw
  UNION ALL SELECT 2, 8, 'transactions_raw', 'ingested_at', count(*), count(*) - count(ingested_at), count(DISTINCT ingested_at) FROM transactions_raw
  UNION ALL SELECT 3, 1, 'customer_updates', 'update_id', count(*), count(*) - count(update_id), count(DISTINCT update_id) FROM customer_updates
  UNION ALL SELECT 3, 2, 'customer_updates', 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id) FROM customer_updates
  UNION ALL SELECT 3, 3, 'customer_updates', 'updated_at', count(*), count(*) - count(updated_at), count(DISTINCT updated_at) FROM customer_updates
  UNION ALL SELECT 3, 4, 'customer_updates', 'source', count(*), count(*) - count(source), count(DISTINCT source) FROM customer_updates
  UNION ALL SELECT 3, 5, 'customer_updates', 'plan', count(*), count(*) - count(plan), count(DISTINCT plan) FROM customer_updates
  UNION ALL SELECT 3, 6, 'customer_updates', 'city', count(*), count(*) - count(city), count(DISTINCT city) FROM customer_updates
  UNION ALL SELECT 3, 7, 'customer_updates', 'age', count(*), count(*) - count(age), count(DISTINCT age) FROM customer_updates
  UNION ALL SELECT 3, 8, 'customer_updates', 'is_churned', count(*), count(*) - count(is_churned), count(DISTINCT is_churned) FROM customer_updates)
ORDER BY t, p
