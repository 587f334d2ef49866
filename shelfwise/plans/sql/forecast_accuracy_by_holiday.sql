WITH hol AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL),
r AS (SELECT o.*, h.holiday_date IS NOT NULL AS holiday_flag FROM daily_observations o
      LEFT JOIN hol h ON o.date = h.holiday_date WHERE o.date IS NOT NULL)
SELECT holiday_flag, round(avg(abs((units_sold - demand_forecast))), 2)::DOUBLE AS avg_mae, round(100 * avg(CASE WHEN (units_sold - demand_forecast) IS NOT NULL AND units_sold <> 0 THEN abs((units_sold - demand_forecast) / units_sold) END), 2)::DOUBLE AS avg_mape,
       count(*)::BIGINT AS total_records
FROM r GROUP BY holiday_flag
