SELECT store_id, product_id, discount, price, ((price - discount) * units_sold)::DECIMAL(24,2) AS revenue
FROM daily_observations WHERE (price - discount) * units_sold < 0
