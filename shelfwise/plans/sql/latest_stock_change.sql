WITH l AS (SELECT product_id, store_id, date, inventory_level,
                  lag(inventory_level) OVER (PARTITION BY product_id, store_id
                                             ORDER BY date ASC NULLS FIRST, ingested_at, inventory_level ASC NULLS FIRST) AS prev
           FROM daily_observations)
SELECT product_id, store_id, max(date) AS last_stock_change_date, 1::INT AS rn
FROM l WHERE inventory_level IS NOT NULL AND prev IS NOT NULL AND inventory_level <> prev AND date IS NOT NULL
GROUP BY product_id, store_id
