SELECT sum(inventory_level - units_sold)::BIGINT AS total_lost_units
FROM daily_observations WHERE inventory_level < demand_forecast
