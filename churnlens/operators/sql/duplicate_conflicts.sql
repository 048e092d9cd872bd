WITH v AS (
  SELECT transaction_id, ingest_seq, customer_id, txn_date, product_type, channel,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         coalesce(isnan(amount), false) AS a_nan, amount IS NULL AS a_null,
         CASE WHEN isnan(amount) THEN 0 ELSE amount END AS a_key
  FROM transactions_raw
)
SELECT transaction_id,
  CAST(count(*) AS BIGINT) AS n_copies,
  CAST(count(DISTINCT (customer_id, txn_date, a_key, a_nan, a_null, product_type, channel)) AS BIGINT) AS n_versions,
  min(ingest_seq) AS first_ingest_seq,
  max(ingest_seq) AS last_ingest_seq,
  (coalesce(min(a) <> max(a), false) OR (count(a) > 0 AND count(a) < count(*))) AS amount_changed
FROM v GROUP BY transaction_id HAVING count(*) >= 2
