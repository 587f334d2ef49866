SELECT store_id, avg(price * (100 - discount) * units_sold * 0.01)::DOUBLE AS avg_rev_per_dat FROM daily_observations GROUP BY store_id
