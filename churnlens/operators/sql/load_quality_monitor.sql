WITH t AS (
  SELECT *, CAST(ingested_at AS DATE) AS d,
    row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) > 1 AS again
  FROM transactions_raw
), x AS (
  SELECT d, 'missing_amount' AS c, count(*) AS n, count(*) FILTER (amount IS NULL OR isnan(amount)) AS bad FROM t GROUP BY d
  UNION ALL SELECT d, 'negative_amount', count(*), count(*) FILTER (amount < 0) FROM t GROUP BY d
  UNION ALL SELECT d, 'missing_product_type', count(*), count(*) FILTER (product_type IS NULL) FROM t GROUP BY d
  UNION ALL SELECT d, 'repeated_id', count(*), count(*) FILTER (again) FROM t GROUP BY d
), p AS (SELECT *, bad * 100.0::DOUBLE / n AS pct FROM x),
q AS (
  SELECT a.d, a.c, quantile_cont(b.pct, 0.25) AS q1, quantile_cont(b.pct, 0.75) AS q3
  FROM p a JOIN p b ON a.c = b.c AND b.d BETWEEN a.d - 28 AND a.d - 1 GROUP BY a.d, a.c HAVING count(*) >= 7
)
SELECT p.d AS load_day, p.c AS check_name, n AS n_rows, bad AS bad_rows, pct AS bad_pct, q3 + 3 * (q3 - q1) AS upper_fence,
  coalesce(pct > q3 + 3 * (q3 - q1) + 0.000001, false) AS alert
FROM p LEFT JOIN q ON p.d = q.d AND p.c = q.c
