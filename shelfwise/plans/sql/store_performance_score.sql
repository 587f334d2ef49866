WITH b AS (SELECT store_id, sum(price * (100 - discount) * units_sold * 0.01) AS r, round(sum(units_sold) / nullif(avg(inventory_level), 0), 2) AS t,
                  count(CASE WHEN inventory_level < demand_forecast THEN 1 END) AS u
           FROM daily_observations GROUP BY store_id),
mm AS (SELECT min(r) AS r0, max(r) AS r1, min(t) AS t0, max(t) AS t1, min(u) AS u0, max(u) AS u1 FROM b),
sc AS (SELECT store_id, round(100 * (0.5 * (r - r0) / nullif(r1 - r0, 0) + 0.3 * (t - t0) / nullif(t1 - t0, 0)
                                    + 0.2 * (1 - (u - u0) / nullif(u1 - u0, 0))), 2)::DOUBLE AS performance_score FROM b, mm)
SELECT store_id, performance_score FROM sc
