SELECT count(*)::BIGINT AS shortfall_events FROM daily_observations WHERE inventory_level < demand_forecast
