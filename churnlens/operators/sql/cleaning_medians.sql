WITH a AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v
  FROM customers_raw
), ak AS (
  SELECT v FROM a WHERE (v >= 18 AND v <= 90) OR v IS NULL
), f AS (
  SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS v FROM first_copies
), q AS (
  SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM f
), fk AS (
  SELECT v FROM f, q WHERE v IS NULL OR (v >= 0 AND v <= q3 + 3 * (q3 - q1))
)
SELECT 'age' AS column_name, CAST(count(v) AS BIGINT) AS n, CAST(count(*) - count(v) AS BIGINT) AS missing,
       CAST(median(v) AS DOUBLE) AS median FROM ak
UNION ALL
SELECT 'amount', CAST(count(v) AS BIGINT), CAST(count(*) - count(v) AS BIGINT), CAST(median(v) AS DOUBLE) FROM fk
