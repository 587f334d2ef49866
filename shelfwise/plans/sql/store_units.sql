SELECT store_id, sum(units_sold)::BIGINT AS total_unitsold FROM daily_observations GROUP BY store_id
