WITH d AS (SELECT store_id, date, sum(inventory_level) AS st, sum(units_sold) AS u
           FROM daily_observations GROUP BY store_id, date)
SELECT store_id, round(sum(u) / nullif(avg(st), 0), 2)::DOUBLE AS avg_inventory_turnover FROM d GROUP BY store_id
