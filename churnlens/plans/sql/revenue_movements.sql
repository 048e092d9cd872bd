-- Month by month, revenue of new, returned, grown, shrunk and lost accounts.
WITH s AS (SELECT customer_id, date_trunc('month', txn_date)::DATE AS m, round(sum(amount::DECIMAL(18,3)), 2) AS a FROM clean_transactions GROUP BY ALL),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM s), (SELECT max(m) FROM s), INTERVAL 1 MONTH))::DATE AS m),
pairs AS (
  SELECT months.m, c.customer_id, now.a AS a, was.a AS b, EXISTS (SELECT 1 FROM s e WHERE e.customer_id = c.customer_id AND e.m < months.m) AS before
  FROM months CROSS JOIN (SELECT DISTINCT customer_id FROM s) c
  LEFT JOIN s now ON now.customer_id = c.customer_id AND now.m = months.m
  LEFT JOIN s was ON was.customer_id = c.customer_id AND was.m = months.m - INTERVAL 1 MONTH
)
SELECT strftime(m, '%Y-%m') AS txn_month, coalesce(sum(b), 0)::DOUBLE AS opening,
  coalesce(sum(a) FILTER (b IS NULL AND NOT before), 0)::DOUBLE AS new_revenue,
  coalesce(sum(a) FILTER (b IS NULL AND before), 0)::DOUBLE AS returned_revenue,
  coalesce(sum(a - b) FILTER (a > b), 0)::DOUBLE AS expansion, coalesce(sum(b - a) FILTER (a < b), 0)::DOUBLE AS contraction,
  coalesce(sum(b) FILTER (a IS NULL), 0)::DOUBLE AS lost_revenue, coalesce(sum(a), 0)::DOUBLE AS closing
FROM pairs GROUP BY m
