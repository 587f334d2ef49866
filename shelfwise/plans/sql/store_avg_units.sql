SELECT store_id, avg(units_sold)::DOUBLE AS avg_soldunits_perday FROM daily_observations GROUP BY store_id
