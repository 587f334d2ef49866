WITH p AS (SELECT region, product_id, sum(units_sold)::BIGINT AS total_units_sold
           FROM daily_observations GROUP BY region, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_units_sold DESC NULLS LAST, product_id ASC NULLS FIRST)
        AS rn FROM p)
SELECT region, product_id, total_units_sold, rn::INT AS rank_in_region FROM r WHERE rn <= 10
