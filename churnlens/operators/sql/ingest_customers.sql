SELECT customer_id, reason IS NULL AS accepted, reason FROM (
  SELECT customer_id,
    CASE WHEN customer_id IS NULL OR regexp_replace(customer_id, '^\s+|\s+$', '', 'g') = '' THEN 'missing_key'
         WHEN signup_date IS NULL OR NOT (regexp_matches(signup_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              AND try_strptime(signup_date, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
         WHEN is_churned IS NULL OR is_churned NOT IN (0, 1) THEN 'bad_flag' END AS reason
  FROM customers_raw)
