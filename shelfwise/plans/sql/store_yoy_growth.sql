WITH s AS (SELECT store_id, sum(CASE WHEN year(date) = 2022 THEN price * (100 - discount) * units_sold * 0.01 END) AS r22,
                  sum(CASE WHEN year(date) = 2023 THEN price * (100 - discount) * units_sold * 0.01 END) AS r23,
                  count(CASE WHEN year(date) = 2022 THEN 1 END) AS n22, count(CASE WHEN year(date) = 2023 THEN 1 END) AS n23
           FROM daily_observations WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT store_id, r22::DECIMAL(38,4) AS rev_2022, r23::DECIMAL(38,4) AS rev_2023,
       round(100 * (r23 - r22) / nullif(r22, 0), 2)::DOUBLE AS yoy_growth_percent
FROM s WHERE n22 > 0 AND n23 > 0
