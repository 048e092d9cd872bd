SELECT CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS n_rows FROM transactions_raw
