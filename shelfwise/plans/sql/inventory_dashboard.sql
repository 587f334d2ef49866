WITH m AS (SELECT product_id, round(7 * avg(units_sold), 2)::DOUBLE AS reorder_point,
                  round(2 * stddev_pop(units_sold), 2)::DOUBLE AS safety_stock_level,
                  round(CASE WHEN sum(units_sold) >= 0 THEN sqrt(2 * sum(units_sold) * 50 / 10) END, 2)::DOUBLE AS eoq_units,
                  round(100.0 * count(CASE WHEN inventory_level >= units_sold THEN 1 END) / count(*), 2)::DOUBLE
                    AS service_level_percent,
                  round(100.0 * count(CASE WHEN inventory_level < units_sold THEN 1 END) / count(*), 2)::DOUBLE
                    AS stockout_rate_percent,
                  round(sum(units_sold) / nullif(avg(inventory_level), 0), 2)::DOUBLE AS inventory_turnover_ratio,
                  sum(units_sold * price) AS gross
           FROM daily_observations GROUP BY product_id),
t AS (SELECT sum(gross) AS grand FROM m)
SELECT product_id, reorder_point, safety_stock_level, eoq_units, service_level_percent, stockout_rate_percent,
       inventory_turnover_ratio,
       CASE WHEN round(100 * gross / nullif(grand, 0), 2) >= 80 THEN 'A'
            WHEN round(100 * gross / nullif(grand, 0), 2) >= 15 THEN 'B' ELSE 'C' END AS abc_class
FROM m, t WHERE product_id IS NOT NULL
