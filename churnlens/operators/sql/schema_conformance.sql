WITH c AS (
  SELECT
    count(*) FILTER (WHERE age IS NOT NULL AND NOT coalesce(regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'), false)) AS age_bad,
    count(*) FILTER (WHERE signup_date IS NOT NULL AND NOT (regexp_matches(signup_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(signup_date, '%Y-%m-%d') IS NOT NULL)) AS signup_bad,
    count(*) FILTER (WHERE is_churned IS NOT NULL AND is_churned NOT IN (0, 1)) AS flag_bad
  FROM customers_raw
), t AS (
  SELECT
    count(*) FILTER (WHERE txn_date IS NOT NULL AND NOT (regexp_matches(txn_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(txn_date, '%Y-%m-%d') IS NOT NULL)) AS date_bad,
    count(*) FILTER (WHERE amount IS NOT NULL AND (isnan(amount) OR isinf(amount))) AS amount_bad
  FROM transactions_raw
)
SELECT table_name, column_name, expected_type, present, CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT 1 AS p, 'customers_raw' AS table_name, 'customer_id' AS column_name, 'text' AS expected_type, true AS present, 0 AS n_rows
  UNION ALL SELECT 2, 'customers_raw', 'age', 'number', true, (SELECT age_bad FROM c)
  UNION ALL SELECT 3, 'customers_raw', 'gender', 'text', true, 0
  UNION ALL SELECT 4, 'customers_raw', 'city', 'text', true, 0
  UNION ALL SELECT 5, 'customers_raw', 'signup_date', 'date', true, (SELECT signup_bad FROM c)
  UNION ALL SELECT 6, 'customers_raw', 'plan', 'text', true, 0
  UNION ALL SELECT 7, 'customers_raw', 'is_churned', 'flag', true, (SELECT flag_bad FROM c)
  UNION ALL SELECT 8, 'transactions_raw', 'transaction_id', 'text', true, 0
  UNION ALL SELECT 9, 'transactions_raw', 'customer_id', 'text', true, 0
  UNION ALL SELECT 10, 'transactions_raw', 'txn_date', 'date', true, (SELECT date_bad FROM t)
  UNION ALL SELECT 11, 'transactions_raw', 'amount', 'number', true, (SELECT amount_bad FROM t)
  UNION ALL SELECT 12, 'transactions_raw', 'product_type', 'text', true, 0
  UNION ALL SELECT 13, 'transactions_raw', 'channel', 'text', true, 0)
ORDER BY p
