SELECT product_id, date, discount, (units_sold - demand_forecast)::DECIMAL(13,2) AS forecast_error
FROM daily_observations ORDER BY discount DESC NULLS LAST
