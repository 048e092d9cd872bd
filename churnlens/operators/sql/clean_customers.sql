-- Typed, filled accounts: ages read as decimals after trimming, kept in
-- [18, 90] or missing, missing ages filled with the median and truncated.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age_num
  FROM customers_raw
), kept AS (
  SELECT * FROM parsed WHERE (age_num >= 18 AND age_num <= 90) OR age_num IS NULL
), med AS (
  SELECT median(age_num) AS m FROM kept
), typed AS (
  SELECT kept.*, CAST(trunc(coalesce(age_num, m)) AS INTEGER) AS age_int FROM kept, med
)
SELECT customer_id,
  age_int AS age,
  CASE WHEN gender IS NULL OR gender = 'UNKNOWN' THEN 'Other' ELSE gender END AS gender,
  coalesce(city, 'Unknown') AS city,
  CAST(signup_date AS DATE) AS signup_date,
  coalesce(plan, 'Free') AS plan,
  is_churned,
  CAST(date_diff('day', CAST(signup_date AS DATE), DATE '2024-01-01') AS INTEGER) AS tenure_days,
  CASE WHEN age_int > 17 AND age_int <= 24 THEN '18-24'
       WHEN age_int > 24 AND age_int <= 34 THEN '25-34'
       WHEN age_int > 34 AND age_int <= 44 THEN '35-44'
       WHEN age_int > 44 AND age_int <= 54 THEN '45-54'
       WHEN age_int > 54 AND age_int <= 90 THEN '55+' END AS age_group
FROM typed
