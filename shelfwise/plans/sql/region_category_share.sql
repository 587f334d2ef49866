WITH prod AS (SELECT DISTINCT product_id, category FROM daily_observations WHERE product_id IS NOT NULL),
j AS (SELECT o.region, p.category, o.price * (100 - o.discount) * o.units_sold * 0.01 AS rev
      FROM daily_observations o JOIN prod p ON o.product_id = p.product_id),
c AS (SELECT region, category, sum(rev) AS r FROM j GROUP BY region, category)
SELECT region, category, round(r, 2)::DOUBLE AS total_revenue,
       round(100 * r / nullif(sum(r) OVER (PARTITION BY region), 0), 2)::DOUBLE AS percent_of_region_revenue
FROM c
