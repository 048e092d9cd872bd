WITH age_v AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v
  FROM customers_raw
), amt AS (
  SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS v FROM transactions_raw
), s AS (
  SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM amt
), nulls AS (
  SELECT t, p, table_name, column_name, n_rows FROM (
    SELECT 1 AS t, 1 AS p, 'customers_raw' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS n_rows FROM customers_raw
    UNION ALL SELECT 1, 2, 'customers_raw', 'age', count(*) FILTER (WHERE age IS NULL) FROM customers_raw
    UNION ALL SELECT 1, 3, 'customers_raw', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM customers_raw
    UNION ALL SELECT 1, 4, 'customers_raw', 'city', count(*) FILTER (WHERE city IS NULL) FROM customers_raw
    UNION ALL SELECT 1, 5, 'customers_raw', 'signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM customers_raw
    UNION ALL SELECT 1, 6, 'customers_raw', 'plan', count(*) FILTER (WHERE plan IS NULL) FROM customers_raw
    UNION ALL SELECT 1, 7, 'customers_raw', 'is_churned', count(*) FILTER (WHERE is_churned IS NULL) FROM customers_raw
    UNION ALL SELECT 2, 1, 'transactions_raw', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM transactions_raw
    UNION ALL SELECT 2, 2, 'transactions_raw', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM transactions_raw
    UNION ALL SELECT 2, 3, 'transactions_raw', 'txn_date', count(*) FILTER (WHERE txn_date IS NULL) FROM transactions_raw
    UNION ALL SELECT 2, 4, 'transactions_raw', 'amount', count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM transactions_raw
    UNION ALL SELECT 2, 5, 'transactions_raw', 'product_type', count(*) FILTER (WHERE product_type IS NULL) FROM transactions_raw
    UNION ALL SELECT 2, 6, 'transactions_raw', 'channel', count(*) FILTER (WHERE channel IS NULL) FROM transactions_raw
    UNION ALL SELECT 2, 7, 'transactions_raw', 'ingest_seq', count(*) FILTER (WHERE ingest_seq IS NULL) FROM transactions_raw
    UNION ALL SELECT 2, 8, 'transactions_raw', 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM transactions_raw)
), candidates AS (
  SELECT t, p, 'NULLS' AS check_name, table_name, column_name, n_rows FROM nulls
  UNION ALL SELECT 3, 1, 'DUPLICATE', 'transactions_raw', 'transaction_id',
    (SELECT count(*) - count(DISTINCT transaction_id) FROM transactions_raw)
  UNION ALL SELECT 4, 1, 'OUTLIERS', 'transactions_raw', 'amount',
    (SELECT count(*) FROM amt, s WHERE v < q1 - 3 * (q3 - q1) OR v > q3 + 3 * (q3 - q1))
  UNION ALL SELECT 5, 1, 'INVALID', 'customers_raw', 'age',
    (SELECT count(*) FROM age_v WHERE v IS NULL OR v < 0 OR v > 120)
  UNION ALL SELECT 6, 1, 'NEGATIVE', 'transactions_raw', 'amount',
    (SELECT count(*) FROM transactions_raw WHERE amount < 0)
)
SELECT CAST(row_number() OVER (ORDER BY t, p) AS INTEGER) AS seq, check_name, table_name, column_name,
       CAST(n_rows AS BIGINT) AS n_rows
FROM candidates WHERE n_rows > 0 ORDER BY seq
