WITH hol AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL),
r AS (SELECT o.*, h.holiday_date IS NOT NULL AS holiday_flag FROM daily_observations o
      LEFT JOIN hol h ON o.date = h.holiday_date WHERE o.date IS NOT NULL)
SELECT month(date)::INT AS month, CASE WHEN month(date) IN (11, 12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4) THEN 'Spring'
  WHEN month(date) IN (5, 6, 7, 8) THEN 'Summer' WHEN month(date) IN (9, 10) THEN 'Autumn' END AS season, holiday_flag,
       avg(demand_forecast)::DOUBLE AS avg_forecast, avg(units_sold)::DOUBLE AS avg_units_sold
FROM r GROUP BY ALL
