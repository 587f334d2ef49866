WITH g AS (SELECT competitor_pricing - price AS gap, units_sold FROM daily_observations)
SELECT CASE WHEN gap > 5 THEN 'Much Cheaper' WHEN gap BETWEEN 1 AND 5 THEN 'Slightly Cheaper'
            WHEN gap BETWEEN -5 AND -1 THEN 'Slightly Expensive' WHEN gap < -5 THEN 'Much Expensive' ELSE 'Same Price' END
         AS price_position,
       round(avg(gap), 2)::DOUBLE AS avg_price_diff, round(avg(units_sold), 2)::DOUBLE AS avg_units_sold
FROM g GROUP BY ALL
