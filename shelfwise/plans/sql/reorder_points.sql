SELECT product_id, round(7 * avg(units_sold), 2)::DOUBLE AS reorder_point FROM daily_observations GROUP BY product_id
