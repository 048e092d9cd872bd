-- Payments within 90 days after a cancellation, by its reason.
WITH c AS (SELECT *, ended_on::DATE AS d, lower(trim(reason)) AS k FROM cancellations),
spelt AS (SELECT k, arg_min(reason, (-n, reason)) AS p FROM (SELECT k, reason, count(*) AS n FROM c WHERE reason IS NOT NULL GROUP BY ALL) GROUP BY k),
w AS (
  SELECT c.cancellation_id, c.customer_id, c.d, s.p AS reason, (SELECT min(x.d) FROM c x WHERE x.customer_id = c.customer_id AND x.d > c.d) AS nxt
  FROM c LEFT JOIN spelt s ON s.k = c.k WHERE c.d BETWEEN DATE '2022-01-01' AND DATE '2023-10-02'
), r AS (
  SELECT w.cancellation_id, any_value(w.reason) AS reason, min(t.txn_date - w.d) AS days, sum(t.amount) AS a
  FROM w LEFT JOIN clean_transactions t ON t.customer_id = w.customer_id AND t.txn_date > w.d AND t.txn_date <= w.d + 90 AND (w.nxt IS NULL OR t.txn_date <= w.nxt)
  GROUP BY 1
)
SELECT reason, count(*) AS cancellations, count(days) AS returned, floor(count(days) * 1000 / count(*) + 0.5) / 10 AS returned_pct,
  median(days)::DOUBLE AS median_days, coalesce(sum(a), 0) AS revenue
FROM r GROUP BY reason
