SELECT product_id,
       round(CASE WHEN sum(units_sold) >= 0 THEN sqrt(2 * sum(units_sold) * 50 / 10) END, 2)::DOUBLE AS eoq_units
FROM daily_observations GROUP BY product_id
