SELECT product_id, round(sum(units_sold) / nullif(avg(inventory_level), 0), 2)::DOUBLE AS inventory_turnover_ratio
FROM daily_observations GROUP BY product_id
