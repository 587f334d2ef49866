SELECT store_id, product_id, discount, round(avg(units_sold), 2)::DOUBLE AS avg_units_sold, round(avg(price * (100 - discount) * units_sold * 0.01), 2)::DOUBLE AS avg_revenue
FROM daily_observations GROUP BY store_id, product_id, discount
