WITH l AS (SELECT product_id, store_id, date, inventory_level,
                  lag(inventory_level) OVER (PARTITION BY product_id, store_id
                                             ORDER BY date ASC NULLS FIRST, ingested_at, inventory_level ASC NULLS FIRST)
                    AS previous_level
           FROM daily_observations)
SELECT product_id, store_id, date, inventory_level, previous_level,
       CASE WHEN inventory_level IS NOT NULL AND previous_level IS NOT NULL AND inventory_level <> previous_level THEN date END
         AS stock_change_date
FROM l
