WITH b AS (SELECT store_id, sum(price * (100 - discount) * units_sold * 0.01) AS r, round(sum(units_sold) / nullif(avg(inventory_level), 0), 2) AS t,
                  count(CASE WHEN inventory_level < demand_forecast THEN 1 END) AS u
           FROM daily_observations GROUP BY store_id),
mm AS (SELECT min(r) AS r0, max(r) AS r1, min(t) AS t0, max(t) AS t1, min(u) AS u0, max(u) AS u1 FROM b),
sc AS (SELECT store_id, round(100 * (0.5 * (r - r0) / nullif(r1 - r0, 0) + 0.3 * (t - t0) / nullif(t1 - t0, 0)
                                    + 0.2 * (1 - (u - u0) / nullif(u1 - u0, 0))), 2)::DOUBLE AS performance_score FROM b, mm),
base AS (SELECT store_id, sum(price * (100 - discount) * units_sold * 0.01)::DECIMAL(38,4) AS total_rev, sum(units_sold)::BIGINT AS total_unitsold,
                avg(units_sold)::DOUBLE AS avg_soldunits_perday,
                count(CASE WHEN inventory_level < units_sold THEN 1 END)::BIGINT AS understock_events,
                count(CASE WHEN inventory_level < demand_forecast THEN 1 END)::BIGINT AS shortfall_events
         FROM daily_observations GROUP BY store_id),
d AS (SELECT store_id, date, sum(inventory_level) AS st, sum(units_sold) AS u FROM daily_observations GROUP BY store_id, date),
tv AS (SELECT store_id, round(sum(u) / nullif(avg(st), 0), 2)::DOUBLE AS avg_inventory_turnover FROM d GROUP BY store_id),
y AS (SELECT store_id, sum(CASE WHEN year(date) = 2022 THEN price * (100 - discount) * units_sold * 0.01 END) AS r22,
             sum(CASE WHEN year(date) = 2023 THEN price * (100 - discount) * units_sold * 0.01 END) AS r23,
             count(CASE WHEN year(date) = 2022 THEN 1 END) AS n22, count(CASE WHEN year(date) = 2023 THEN 1 END) AS n23
      FROM daily_observations WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT base.store_id, total_rev, total_unitsold, avg_soldunits_perday, tv.avg_inventory_turnover, understock_events,
       shortfall_events,
       CASE WHEN y.n22 > 0 AND y.n23 > 0 THEN round(100 * (y.r23 - y.r22) / nullif(y.r22, 0), 2)::DOUBLE END AS yoy_growth_percent,
       sc.performance_score
FROM base
JOIN tv ON base.store_id IS NOT DISTINCT FROM tv.store_id
JOIN sc ON base.store_id IS NOT DISTINCT FROM sc.store_id
LEFT JOIN y ON base.store_id = y.store_id
