-- The first-arrived copy (lowest ingest_seq) of each transaction_id, raw columns.
SELECT transaction_id, customer_id, txn_date, amount, product_type, channel, ingest_seq, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) AS rn
      FROM transactions_raw)
WHERE rn = 1
