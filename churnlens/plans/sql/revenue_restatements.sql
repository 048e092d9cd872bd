-- What was known of each month's revenue at the end of it and of every later month.
WITH t AS (SELECT date_trunc('month', c.txn_date)::DATE AS m, c.amount, f.ingested_at FROM clean_transactions c JOIN first_copies f USING (transaction_id)),
last AS (SELECT greatest(max(m), date_trunc('month', max(ingested_at))::DATE) AS l FROM t),
grid AS (SELECT m, unnest(generate_series(m, l, INTERVAL 1 MONTH))::DATE AS r FROM (SELECT DISTINCT m FROM t), last)
SELECT strftime(g.m, '%Y-%m') AS txn_month, strftime(g.r, '%Y-%m') AS report_month,
  count(*) FILTER (t.ingested_at < g.r + INTERVAL 1 MONTH) AS transactions,
  coalesce(sum(t.amount) FILTER (t.ingested_at < g.r + INTERVAL 1 MONTH), 0) AS revenue,
  coalesce(sum(t.amount) FILTER (t.ingested_at < g.r + INTERVAL 1 MONTH), 0) * 100 / nullif(sum(t.amount), 0) AS revenue_pct
FROM grid g JOIN t ON t.m = g.m GROUP BY g.m, g.r
