WITH p AS (SELECT region, sum(price * (100 - discount) * units_sold * 0.01) AS r FROM daily_observations GROUP BY region),
t AS (SELECT sum(r) AS tot FROM p)
SELECT region, round(r, 2)::DOUBLE AS reg_rev, round(100 * r / nullif(tot, 0), 2)::DOUBLE AS percent_of_total_revenue FROM p, t
