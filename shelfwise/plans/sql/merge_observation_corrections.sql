WITH cand AS (
  SELECT date, store_id, product_id, category, region, inventory_level, units_sold, units_ordered, demand_forecast, price,
         discount, weather_condition, holiday_promotion, competitor_pricing, seasonality, ingested_at, source_file,
         0 AS src, 0::BIGINT AS cid, false AS is_void
  FROM daily_observations
  UNION ALL
  SELECT date, store_id, product_id, category, region, inventory_level, units_sold, units_ordered, demand_forecast, price,
         discount, weather_condition, holiday_promotion, competitor_pricing, seasonality, ingested_at, source_file,
         1, correction_id, is_void
  FROM observation_corrections),
c AS (SELECT DISTINCT * FROM cand WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL),
t AS (SELECT *, rank() OVER (PARTITION BY date, store_id, product_id ORDER BY ingested_at DESC, src DESC, cid DESC) AS rk
      FROM c),
w AS (SELECT * FROM t WHERE rk = 1),
k AS (SELECT date, store_id, product_id, count(*) AS n FROM w GROUP BY date, store_id, product_id)
SELECT w.date, w.store_id, w.product_id, category, region, inventory_level, units_sold, units_ordered, demand_forecast, price,
       discount, weather_condition, holiday_promotion, competitor_pricing, seasonality, ingested_at, source_file
FROM w JOIN k ON w.date = k.date AND w.store_id = k.store_id AND w.product_id = k.product_id
WHERE k.n = 1 AND NOT w.is_void
