WITH prod AS (SELECT DISTINCT product_id, category FROM daily_observations WHERE product_id IS NOT NULL),
j AS (SELECT o.region, p.category, o.product_id, o.price * (100 - o.discount) * o.units_sold * 0.01 AS rev
      FROM daily_observations o JOIN prod p ON o.product_id = p.product_id),
c AS (SELECT region, category, sum(rev) AS r, count(DISTINCT product_id) AS n FROM j GROUP BY region, category),
c2 AS (SELECT *, r / nullif(n, 0) AS ratio FROM c)
SELECT region, category, round(r, 2)::DOUBLE AS total_revenue, n::BIGINT AS product_count,
       round(ratio, 2)::DOUBLE AS avg_revenue_per_product,
       round(100 * ratio / nullif(sum(ratio) OVER (PARTITION BY region), 0), 2)::DOUBLE AS normalized_percent_contribution
FROM c2
