SELECT count(*)::BIGINT AS understock_events FROM daily_observations WHERE inventory_level < units_sold
