SELECT round(sum((demand_forecast - units_sold) * price), 2)::DOUBLE AS estimated_lost_revenue
FROM daily_observations WHERE inventory_level < demand_forecast
