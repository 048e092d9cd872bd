WITH r AS (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS v FROM transactions_raw),
s AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM r)
SELECT q1, q3, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper,
  CAST((SELECT count(*) FROM r WHERE v < s.q1 - 3 * (s.q3 - s.q1) OR v > s.q3 + 3 * (s.q3 - s.q1)) AS BIGINT) AS n_rows
FROM s
