SELECT 'store_id' AS key_column, c.store_id AS key_value, count(*)::BIGINT AS n_rows
FROM observation_corrections c WHERE c.store_id IS NOT NULL
  AND c.store_id NOT IN (SELECT store_id FROM daily_observations WHERE store_id IS NOT NULL) GROUP BY c.store_id
UNION ALL
SELECT 'product_id', c.product_id, count(*)::BIGINT FROM observation_corrections c WHERE c.product_id IS NOT NULL
  AND c.product_id NOT IN (SELECT product_id FROM daily_observations WHERE product_id IS NOT NULL) GROUP BY c.product_id
UNION ALL
SELECT 'date', strftime(c.date, '%Y-%m-%d'), count(*)::BIGINT FROM observation_corrections c WHERE c.date IS NOT NULL
  AND c.date NOT IN (SELECT date FROM daily_observations WHERE date IS NOT NULL) GROUP BY c.date
