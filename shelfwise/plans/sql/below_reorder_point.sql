WITH rp AS (SELECT product_id, round(7 * sum(units_sold) / count(units_sold), 2) AS rp
            FROM daily_observations WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT o.product_id, o.store_id, o.date, o.inventory_level, rp.rp::DOUBLE AS reorder_point
FROM daily_observations o JOIN rp ON o.product_id = rp.product_id WHERE o.inventory_level <= rp.rp
