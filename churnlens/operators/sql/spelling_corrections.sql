WITH v AS (
  SELECT 'customers_raw' AS t, 'gender' AS c, gender AS v FROM customers_raw
  UNION ALL SELECT 'customers_raw', 'city', city FROM customers_raw
  UNION ALL SELECT 'customers_raw', 'plan', plan FROM customers_raw
  UNION ALL SELECT 'transactions_raw', 'product_type', product_type FROM transactions_raw
  UNION ALL SELECT 'transactions_raw', 'channel', channel FROM transactions_raw
  UNION ALL SELECT 'cancellations', 'reason', reason FROM cancellations
), n AS (SELECT t, c, v, lower(trim(v)) AS k, count(*) AS n FROM v WHERE v IS NOT NULL GROUP BY ALL)
SELECT t AS table_name, c AS column_name, v AS value,
  first_value(v) OVER (PARTITION BY t, c, k ORDER BY n DESC, v) AS preferred, n AS n_rows
FROM n
