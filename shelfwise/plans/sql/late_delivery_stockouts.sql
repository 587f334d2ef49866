WITH lines AS (SELECT DISTINCT * FROM purchase_orders WHERE quantity >= 1),
arrived AS (
  SELECT order_line_id, min(delivered_on) AS first_on FROM (SELECT DISTINCT * FROM supplier_deliveries WHERE quantity >= 1) GROUP BY 1
), late AS (SELECT * FROM lines JOIN arrived USING (order_line_id) WHERE first_on - ordered_on > 7),
o AS (
  SELECT date, store_id, product_id, inventory_level < units_sold AS short
  FROM current_observations WHERE inventory_level IS NOT NULL AND units_sold IS NOT NULL
), seen AS (
  SELECT supplier_id, short, EXISTS (
    SELECT 1 FROM late WHERE late.supplier_id IS NOT DISTINCT FROM s.supplier_id AND late.store_id = o.store_id
      AND late.product_id = o.product_id AND o.date BETWEEN ordered_on + 8 AND first_on) AS waiting
  FROM o JOIN (SELECT DISTINCT supplier_id, store_id, product_id FROM lines) s USING (store_id, product_id)
)
SELECT supplier_id, (SELECT count(*) FROM late WHERE late.supplier_id IS NOT DISTINCT FROM seen.supplier_id) AS late_lines,
       count(*) FILTER (waiting) AS waiting_days, count(*) FILTER (waiting AND short) AS waiting_stockouts,
       round(100.0 * count(*) FILTER (waiting AND short) / count(*) FILTER (waiting), 2) AS waiting_stockout_percent,
       round(100.0 * count(*) FILTER (NOT waiting AND short) / nullif(count(*) FILTER (NOT waiting), 0), 2) AS other_stockout_percent
FROM seen GROUP BY supplier_id HAVING count(*) FILTER (waiting) > 0
