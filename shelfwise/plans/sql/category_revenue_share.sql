WITH prod AS (SELECT DISTINCT product_id, category FROM daily_observations WHERE product_id IS NOT NULL),
j AS (SELECT p.category, o.price * (100 - o.discount) * o.units_sold * 0.01 AS rev
      FROM daily_observations o JOIN prod p ON o.product_id = p.product_id),
c AS (SELECT category, sum(rev) AS r FROM j GROUP BY category),
t AS (SELECT sum(r) AS tot FROM c)
SELECT category, round(r, 2)::DOUBLE AS cat_rev, round(100 * r / nullif(tot, 0), 2)::DOUBLE AS percent_of_total_revenue FROM c, t
