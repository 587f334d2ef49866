WITH RECURSIVE top AS (
  SELECT DISTINCT date, store_id, product_id, category, region, inventory_level, units_sold, units_ordered, demand_forecast, price,
         discount, weather_condition, holiday_promotion, competitor_pricing, seasonality, source_file
  FROM daily_observations
  WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY date, store_id, product_id ORDER BY ingested_at DESC) = 1
), cur AS (
  SELECT *, CASE WHEN units_sold < 0 THEN 0 ELSE units_sold END AS units
  FROM top QUALIFY count(*) OVER (PARTITION BY date, store_id, product_id) = 1
), series AS (
  SELECT store_id, product_id, min(date) AS first, max(date) - min(date) + 1 AS days, CAST(sum(units) AS BIGINT) AS total,
         round((7 * sum(units) + 2 * sqrt(CAST(count(units) * sum(units * units) - sum(units) * sum(units) AS DOUBLE))) / count(units), 2) AS point,
         CAST(ceil(sqrt(2.0 * sum(units) * 50 / 10)) AS BIGINT) AS lot, count(*) FILTER (inventory_level < units_sold) AS observed
  FROM cur GROUP BY ALL HAVING total > 0
), demand AS (SELECT store_id, product_id, date - first AS day, units FROM cur JOIN series USING (store_id, product_id)),
replay AS (
  SELECT store_id, product_id, 0 AS day, CAST(lot + ceil(point) AS BIGINT) AS stock, [0::BIGINT, 0, 0, 0, 0, 0, 0] AS due,
         0::BIGINT AS lots, 0::BIGINT AS lost, 0::BIGINT AS stockouts
  FROM series
  UNION ALL
  SELECT store_id, product_id, day + 1, left_over, due[2:] || [ordered], lots + ordered, lost + wanted - served, stockouts + (wanted > served)::BIGINT
  FROM (
    SELECT *, CASE WHEN left_over + lot * list_sum(due[2:]) > point THEN 0
                   ELSE CAST(floor((point - left_over - lot * list_sum(due[2:])) / lot) AS BIGINT) + 1 END AS ordered
    FROM (
      SELECT r.*, s.lot, s.point, coalesce(d.units, 0) AS wanted, least(r.stock + r.due[1] * s.lot, wanted) AS served,
             r.stock + r.due[1] * s.lot - served AS left_over
      FROM replay r JOIN series s ON r.store_id = s.store_id AND r.product_id = s.product_id AND r.day < s.days
      LEFT JOIN demand d ON r.store_id = d.store_id AND r.product_id = d.product_id AND r.day = d.day
    )
  )
)
SELECT store_id, product_id, days, total AS demand_units, lots AS lots_ordered, lost AS lost_units, stockouts AS stockout_days,
       observed AS observed_stockout_days
FROM replay JOIN series USING (store_id, product_id) WHERE day = days
