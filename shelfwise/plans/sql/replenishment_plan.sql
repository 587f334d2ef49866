WITH o AS (SELECT *, CASE WHEN units_sold < 0 THEN 0 ELSE units_sold END AS units FROM current_observations),
policy AS (
  SELECT store_id, product_id,
         round((7 * sum(units) + 2 * sqrt(CAST(count(units) * sum(units * units) - sum(units) * sum(units) AS DOUBLE))) / count(units), 2) AS reorder_level,
         CAST(ceil(sqrt(2.0 * sum(units) * 50 / 10)) AS BIGINT) AS lot
  FROM o GROUP BY ALL HAVING sum(units) > 0
), plan AS (SELECT max(date) AS day FROM o),
closing AS (
  SELECT store_id, product_id, max(date) AS last_on, max_by(inventory_level - units_sold, date) AS closing_stock
  FROM o WHERE inventory_level - units_sold IS NOT NULL GROUP BY ALL
), lines AS (SELECT DISTINCT * FROM purchase_orders WHERE quantity >= 1),
arrived AS (
  SELECT order_line_id, sum(quantity) AS n FROM (SELECT DISTINCT * FROM supplier_deliveries WHERE quantity >= 1), plan
  WHERE delivered_on <= day GROUP BY 1
), open AS (
  SELECT store_id, product_id, sum(greatest(quantity - coalesce(n, 0), 0)) AS units
  FROM plan, lines LEFT JOIN arrived USING (order_line_id) WHERE ordered_on BETWEEN day - 29 AND day GROUP BY ALL
), usual AS (
  SELECT product_id, first(supplier_id ORDER BY n DESC, supplier_id) AS supplier_id
  FROM (SELECT product_id, supplier_id, count(*) AS n FROM lines WHERE supplier_id IS NOT NULL GROUP BY ALL) GROUP BY 1
)
SELECT store_id, product_id, supplier_id, CAST(closing_stock AS BIGINT) AS closing_stock, CAST(coalesce(units, 0) AS BIGINT) AS on_order_units,
       reorder_level, CAST(lot * (floor((reorder_level - closing_stock - coalesce(units, 0)) / lot) + 1) AS BIGINT) AS order_units
FROM policy JOIN closing USING (store_id, product_id) LEFT JOIN open USING (store_id, product_id) LEFT JOIN usual USING (product_id), plan
WHERE day - last_on < 7 AND closing_stock + coalesce(units, 0) <= reorder_level
