SELECT CAST(count(*) - count(DISTINCT transaction_id) AS BIGINT) AS n_rows FROM transactions_raw
