WITH r AS (
  SELECT product_id, CAST(discount AS DOUBLE) AS x, CAST(units_sold - demand_forecast AS DOUBLE) AS y
  FROM daily_observations WHERE discount IS NOT NULL AND units_sold IS NOT NULL AND demand_forecast IS NOT NULL
)
SELECT 'product' AS scope, product_id, count(*) AS n_rows, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM r GROUP BY product_id
UNION ALL
SELECT 'all', NULL, count(*), CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END FROM r HAVING count(*) > 0
