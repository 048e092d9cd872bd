SELECT 'duplicates_removed' AS metric,
       CAST((SELECT count(*) FROM transactions_raw) - (SELECT count(DISTINCT transaction_id) FROM transactions_raw) AS BIGINT) AS n_rows
UNION ALL SELECT 'outliers_removed',
       CAST((SELECT count(*) FROM first_copies) - (SELECT count(*) FROM clean_transactions) AS BIGINT)
UNION ALL SELECT 'clean_customers', CAST((SELECT count(*) FROM clean_customers) AS BIGINT)
UNION ALL SELECT 'clean_transactions', CAST((SELECT count(*) FROM clean_transactions) AS BIGINT)
