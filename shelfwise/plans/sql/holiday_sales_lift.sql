WITH hol AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL),
r AS (SELECT o.*, h.holiday_date IS NOT NULL AS holiday_flag FROM daily_observations o
      LEFT JOIN hol h ON o.date = h.holiday_date WHERE o.date IS NOT NULL),
c AS (SELECT category, avg(CASE WHEN holiday_flag THEN units_sold END) AS h, avg(CASE WHEN NOT holiday_flag THEN units_sold END) AS g
      FROM r GROUP BY category)
SELECT category, round(h, 2)::DOUBLE AS holiday_avg_units, round(g, 2)::DOUBLE AS regular_avg_units,
       round(100 * (h / nullif(g, 0) - 1), 2)::DOUBLE AS lift_percent
FROM c
