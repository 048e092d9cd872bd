WITH a AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v
  FROM customers_raw
)
SELECT CAST(count(*) FILTER (WHERE v IS NULL OR v < 0 OR v > 120) AS BIGINT) AS n_rows FROM a
