SELECT date, store_id, product_id, count(*)::BIGINT AS n_rows FROM daily_observations
GROUP BY date, store_id, product_id
HAVING count(*) > 1 OR date IS NULL OR store_id IS NULL OR product_id IS NULL
