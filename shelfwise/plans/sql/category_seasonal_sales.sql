WITH prod AS (SELECT DISTINCT product_id, category FROM daily_observations WHERE product_id IS NOT NULL),
j AS (SELECT p.category, o.* FROM daily_observations o JOIN prod p ON o.product_id = p.product_id WHERE o.date IS NOT NULL)
SELECT category, CASE WHEN month(date) IN (11, 12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4) THEN 'Spring'
  WHEN month(date) IN (5, 6, 7, 8) THEN 'Summer' WHEN month(date) IN (9, 10) THEN 'Autumn' END AS season, sum(units_sold)::BIGINT AS total_units_sold, round(sum(price * (100 - discount) * units_sold * 0.01), 2)::DOUBLE AS total_revenue
FROM j GROUP BY ALL
