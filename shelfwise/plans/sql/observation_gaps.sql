WITH d AS (
  SELECT upper(trim(store_id)) AS store_id, upper(trim(product_id)) AS product_id, date FROM daily_observations
  UNION SELECT upper(trim(store_id)), upper(trim(product_id)), date FROM observation_corrections WHERE NOT is_void
), n AS (
  SELECT *, lead(date) OVER (PARTITION BY store_id, product_id ORDER BY date) AS following
  FROM d WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
)
SELECT store_id, product_id, date + 1 AS gap_start, following - 1 AS gap_end, CAST(following - date - 1 AS BIGINT) AS missing_days
FROM n WHERE following - date > 1
