SELECT transaction_id, ingest_seq, reason IS NULL AS accepted, reason FROM (
  SELECT transaction_id, ingest_seq,
    CASE WHEN transaction_id IS NULL OR regexp_replace(transaction_id, '^\s+|\s+$', '', 'g') = ''
              OR customer_id IS NULL OR regexp_replace(customer_id, '^\s+|\s+$', '', 'g') = '' THEN 'missing_key'
         WHEN txn_date IS NULL OR NOT (regexp_matches(txn_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              AND try_strptime(txn_date, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date' END AS reason
  FROM transactions_raw)
