WITH prod AS (SELECT DISTINCT product_id, category FROM daily_observations WHERE product_id IS NOT NULL),
m AS (SELECT product_id, sum(units_sold) AS s, count(units_sold) AS n FROM daily_observations
      WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.category, round(m.s / nullif(m.n, 0), 2)::DOUBLE AS avg_units_sold,
       CASE WHEN m.s >= 105.39 * m.n THEN 'Fast-Moving' WHEN m.s <= 89.03 * m.n THEN 'Slow-Moving' ELSE 'Medium-Moving' END
         AS movement_category
FROM prod p JOIN m ON p.product_id = m.product_id
