WITH a AS (
  SELECT customer_id, date_diff('day', max(txn_date), DATE '2024-01-01') AS r, count(*) AS f,
    CAST(round(sum(CAST(amount AS DECIMAL(18, 3))), 2) AS DOUBLE) AS m
  FROM clean_customers JOIN clean_transactions USING (customer_id) GROUP BY customer_id
)
SELECT customer_id, r AS recency_days, f AS frequency, m AS monetary,
  1 + 5 * (rank() OVER (ORDER BY r DESC) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY f) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY m) - 1) // count(*) OVER () AS monetary_score
FROM a
