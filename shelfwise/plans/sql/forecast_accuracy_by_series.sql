SELECT store_id, product_id, count(*)::BIGINT AS n_rows, round(avg(abs((units_sold - demand_forecast))), 2)::DOUBLE AS mae, round(100 * avg(CASE WHEN (units_sold - demand_forecast) IS NOT NULL AND units_sold <> 0 THEN abs((units_sold - demand_forecast) / units_sold) END), 2)::DOUBLE AS mape,
       round(avg((units_sold - demand_forecast)), 2)::DOUBLE AS bias
FROM daily_observations GROUP BY store_id, product_id
