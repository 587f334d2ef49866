WITH feed AS (
  SELECT DISTINCT * FROM daily_observations WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY date, store_id, product_id ORDER BY ingested_at DESC) = 1
), before AS (SELECT * FROM feed QUALIFY count(*) OVER (PARTITION BY date, store_id, product_id) = 1),
joined AS (
  SELECT coalesce(b.date, a.date) AS date, coalesce(b.store_id, a.store_id) AS store_id, b.date IS NOT NULL AS was, a.date IS NOT NULL AS now,
    (b.category, b.region, b.inventory_level, b.units_sold, b.units_ordered, b.demand_forecast, b.price, b.discount, b.weather_condition,
     b.holiday_promotion, b.competitor_pricing, b.seasonality) IS DISTINCT FROM
    (a.category, a.region, a.inventory_level, a.units_sold, a.units_ordered, a.demand_forecast, a.price, a.discount, a.weather_condition,
     a.holiday_promotion, a.competitor_pricing, a.seasonality) AS differs,
    CAST(b.price * (100 - b.discount) * b.units_sold AS DECIMAL(38, 2)) / 100 AS old_revenue,
    CAST(a.price * (100 - a.discount) * a.units_sold AS DECIMAL(38, 2)) / 100 AS new_revenue
  FROM before b FULL JOIN current_observations a ON b.date = a.date AND b.store_id = a.store_id AND b.product_id = a.product_id
)
SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) FILTER (now AND NOT was) AS keys_added,
       count(*) FILTER (was AND NOT now) AS keys_removed, count(*) FILTER (was AND now AND differs) AS keys_restated,
       CAST(coalesce(sum(old_revenue), 0) AS DECIMAL(38, 4)) AS revenue_before, CAST(coalesce(sum(new_revenue), 0) AS DECIMAL(38, 4)) AS revenue_after,
       CAST(coalesce(sum(new_revenue), 0) - coalesce(sum(old_revenue), 0) AS DECIMAL(38, 4)) AS revenue_change
FROM joined GROUP BY ALL HAVING keys_added + keys_removed + keys_restated > 0
