SELECT product_id, count(*)::BIGINT AS total_days,
       count(CASE WHEN inventory_level >= units_sold THEN 1 END)::BIGINT AS fulfilled_days,
       round(100.0 * count(CASE WHEN inventory_level >= units_sold THEN 1 END) / count(*), 2)::DOUBLE AS service_level_percent
FROM daily_observations GROUP BY product_id
