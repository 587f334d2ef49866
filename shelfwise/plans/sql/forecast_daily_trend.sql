SELECT date, avg(demand_forecast)::DOUBLE AS avg_forecast, avg(units_sold)::DOUBLE AS avg_units_sold
FROM daily_observations GROUP BY date
