WITH stock AS (
  SELECT store_id, product_id, max(date) AS stock_date, max_by(inventory_level, date) AS stock_units
  FROM current_observations WHERE inventory_level IS NOT NULL GROUP BY ALL HAVING stock_units >= 1
), goods AS (
  SELECT s.*, stock_date - delivered_on AS age, d.quantity,
         sum(d.quantity) OVER (PARTITION BY store_id, product_id ORDER BY delivered_on DESC, delivery_id) - d.quantity AS newer
  FROM stock s JOIN (SELECT DISTINCT * FROM purchase_orders WHERE quantity >= 1) l USING (store_id, product_id)
  JOIN (SELECT DISTINCT * FROM supplier_deliveries WHERE quantity >= 1) d USING (order_line_id)
  WHERE delivered_on < stock_date
), used AS (SELECT store_id, product_id, age, least(quantity, stock_units - newer) AS n FROM goods WHERE newer < stock_units)
SELECT store_id, product_id, stock_date, CAST(stock_units AS BIGINT) AS stock_units, CAST(coalesce(sum(n), 0) AS BIGINT) AS dated_units,
       round(sum(n * age) / sum(n), 2) AS mean_age_days, CAST(max(age) AS INT) AS oldest_age_days
FROM stock LEFT JOIN used USING (store_id, product_id) GROUP BY ALL
