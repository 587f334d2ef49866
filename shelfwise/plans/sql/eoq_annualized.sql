WITH s AS (SELECT (max(date) - min(date) + 1) AS span FROM daily_observations),
p AS (SELECT product_id, sum(units_sold) * 365.0 / span AS a FROM daily_observations, s GROUP BY product_id, span)
SELECT product_id, round(a, 2)::DOUBLE AS annual_demand, round(CASE WHEN a >= 0 THEN sqrt(2 * a * 50 / 10) END, 2)::DOUBLE AS eoq_units
FROM p
