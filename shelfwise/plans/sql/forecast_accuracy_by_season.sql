SELECT CASE WHEN month(date) IN (11, 12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4) THEN 'Spring'
  WHEN month(date) IN (5, 6, 7, 8) THEN 'Summer' WHEN month(date) IN (9, 10) THEN 'Autumn' END AS season, count(*)::BIGINT AS n_rows, round(avg(abs((units_sold - demand_forecast))), 2)::DOUBLE AS mae, round(100 * avg(CASE WHEN (units_sold - demand_forecast) IS NOT NULL AND units_sold <> 0 THEN abs((units_sold - demand_forecast) / units_sold) END), 2)::DOUBLE AS mape,
       round(avg((units_sold - demand_forecast)), 2)::DOUBLE AS bias
FROM daily_observations WHERE date IS NOT NULL GROUP BY ALL
