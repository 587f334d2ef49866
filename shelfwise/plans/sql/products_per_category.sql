SELECT category, count(*)::BIGINT AS num_products
FROM (SELECT DISTINCT product_id, category FROM daily_observations) GROUP BY category
