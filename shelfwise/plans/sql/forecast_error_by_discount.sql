SELECT discount AS discount_percent, avg(abs((units_sold - demand_forecast)))::DOUBLE AS avg_forecast_error
FROM daily_observations GROUP BY discount
