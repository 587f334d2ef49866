WITH prod AS (SELECT DISTINCT product_id, category FROM daily_observations WHERE product_id IS NOT NULL),
j AS (SELECT p.category, o.product_id, o.price * (100 - o.discount) * o.units_sold * 0.01 AS rev
      FROM daily_observations o JOIN prod p ON o.product_id = p.product_id),
c AS (SELECT category, count(DISTINCT product_id) AS n, sum(rev) AS r FROM j GROUP BY category),
c2 AS (SELECT *, r / nullif(n, 0) AS ratio FROM c),
t AS (SELECT sum(ratio) AS tot FROM c2)
SELECT category, n::BIGINT AS num_products, round(r, 2)::DOUBLE AS cat_rev, round(ratio, 2)::DOUBLE AS avg_rev_per_product,
       round(100 * ratio / nullif(tot, 0), 2)::DOUBLE AS normalized_percent_revenue
FROM c2, t
