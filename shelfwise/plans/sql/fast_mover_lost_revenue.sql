WITH p AS (SELECT product_id, sum(units_sold) AS s, count(units_sold) AS n,
                  count(CASE WHEN inventory_level < demand_forecast THEN 1 END) AS k,
                  sum(CASE WHEN inventory_level < demand_forecast THEN (demand_forecast - units_sold) * price END) AS lost
           FROM daily_observations WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, round(s / n, 2)::DOUBLE AS avg_units_sold, k::BIGINT AS shortfall_events,
       round(lost, 2)::DOUBLE AS estimated_lost_revenue
FROM p WHERE s >= 105.39 * n
