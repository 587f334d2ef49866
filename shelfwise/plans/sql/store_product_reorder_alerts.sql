WITH top AS (
  SELECT DISTINCT date, store_id, product_id, category, region, inventory_level, units_sold, units_ordered, demand_forecast, price,
         discount, weather_condition, holiday_promotion, competitor_pricing, seasonality, source_file
  FROM daily_observations
  WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY date, store_id, product_id ORDER BY ingested_at DESC) = 1
), cur AS (SELECT *, inventory_level - units_sold AS closing FROM top QUALIFY count(*) OVER (PARTITION BY date, store_id, product_id) = 1),
points AS (
  SELECT store_id, product_id, round(CAST(7 * sum(units_sold) AS DECIMAL(30, 6)) / count(units_sold), 2) AS point FROM cur GROUP BY ALL
)
SELECT store_id, product_id, CAST(any_value(point) AS DOUBLE) AS reorder_point, count(*) FILTER (closing <= point) AS low_days,
       max(date) FILTER (closing IS NOT NULL) AS last_date, arg_max(closing, date) FILTER (closing IS NOT NULL) AS closing_stock,
       arg_max(closing <= point, date) FILTER (closing IS NOT NULL) AS is_low
FROM cur JOIN points USING (store_id, product_id) GROUP BY store_id, product_id HAVING low_days > 0
