WITH p AS (SELECT product_id, sum(price * (100 - discount) * units_sold * 0.01) AS r FROM daily_observations GROUP BY product_id),
t AS (SELECT sum(r) AS tot FROM p)
SELECT product_id, round(r, 2)::DOUBLE AS prod_rev, round(100 * r / nullif(tot, 0), 2)::DOUBLE AS percent_of_total_revenue
FROM p, t
