-- First copies, NaN as null, amounts kept in [0, Q3 + 3*IQR] or missing,
-- missing amounts filled with the median of the kept ones, periods derived.
WITH f AS (
  SELECT transaction_id, customer_id, txn_date,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         product_type, channel
  FROM first_copies
), q AS (
  SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM f
), kept AS (
  SELECT f.* FROM f, q WHERE amount IS NULL OR (amount >= 0 AND amount <= q3 + 3 * (q3 - q1))
), med AS (
  SELECT median(amount) AS m FROM kept
)
SELECT transaction_id, customer_id, CAST(txn_date AS DATE) AS txn_date,
  coalesce(amount, m) AS amount,
  coalesce(product_type, 'Unknown') AS product_type,
  channel,
  strftime(CAST(txn_date AS DATE), '%Y-%m') AS txn_month,
  CAST(year(CAST(txn_date AS DATE)) AS VARCHAR) || 'Q' || CAST(quarter(CAST(txn_date AS DATE)) AS VARCHAR) AS txn_quarter
FROM kept, med
