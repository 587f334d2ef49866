SELECT product_id, round(2 * stddev_pop(units_sold), 2)::DOUBLE AS safety_stock_level FROM daily_observations GROUP BY product_id
