SELECT product_id, sum(price * (100 - discount) * units_sold * 0.01)::DECIMAL(38,4) AS prod_rev
FROM daily_observations GROUP BY product_id
