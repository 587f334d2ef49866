SELECT region, product_id, sum(units_sold)::BIGINT AS total_units_sold
FROM daily_observations GROUP BY region, product_id
ORDER BY total_units_sold DESC NULLS LAST, region ASC NULLS FIRST, product_id ASC NULLS FIRST LIMIT 10
