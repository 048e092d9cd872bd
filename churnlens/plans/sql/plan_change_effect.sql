WITH u AS (SELECT DISTINCT update_id, customer_id, updated_at, plan FROM customer_updates WHERE plan IS NOT NULL),
steps AS (SELECT customer_id, updated_at, update_id, plan FROM u UNION ALL SELECT customer_id, NULL, NULL, plan FROM customers_raw),
h AS (SELECT *, lag(plan) OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST, update_id) AS prev FROM steps),
ch AS (
  SELECT *, CAST(updated_at AS DATE) AS d FROM h
  WHERE update_id IS NOT NULL AND plan IS DISTINCT FROM prev AND CAST(updated_at AS DATE) BETWEEN DATE '2022-04-01' AND DATE '2023-10-03'
), paid AS (
  SELECT update_id, sum(CAST(amount AS DECIMAL(18, 3))) FILTER (txn_date < d) AS b, sum(CAST(amount AS DECIMAL(18, 3))) FILTER (txn_date >= d) AS a
  FROM ch JOIN clean_transactions t ON t.customer_id = ch.customer_id AND txn_date BETWEEN d - 90 AND d + 89 GROUP BY update_id
), ended AS (
  SELECT DISTINCT update_id, 1 AS e FROM ch JOIN cancellations c ON c.customer_id = ch.customer_id AND CAST(ended_on AS DATE) BETWEEN d AND d + 89
)
SELECT prev AS from_plan, plan AS to_plan, count(*) AS n_changes, CAST(coalesce(sum(b), 0) AS DOUBLE) AS spend_before,
  CAST(coalesce(sum(a), 0) AS DOUBLE) AS spend_after, CAST(count(e) AS BIGINT) AS ended,
  CAST((2000 * count(e) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS ended_pct
FROM ch LEFT JOIN paid USING (update_id) LEFT JOIN ended USING (update_id) GROUP BY prev, plan
