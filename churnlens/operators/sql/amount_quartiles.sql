WITH r AS (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS v FROM transactions_raw),
f AS (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS v FROM first_copies),
s AS (
  SELECT 'raw' AS stage, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM r
  UNION ALL
  SELECT 'first_copy', count(v), quantile_cont(v, 0.25), quantile_cont(v, 0.75) FROM f
)
SELECT stage, CAST(n AS BIGINT) AS n, q1, q3, q3 - q1 AS iqr, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper
FROM s
