SELECT store_id, sum(price * (100 - discount) * units_sold * 0.01)::DECIMAL(38,4) AS total_rev FROM daily_observations GROUP BY store_id
