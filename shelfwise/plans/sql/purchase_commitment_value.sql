WITH lines AS (SELECT DISTINCT * FROM purchase_orders WHERE quantity >= 1),
priced AS (
  SELECT order_line_id, date, price
  FROM lines l JOIN daily_observations o ON l.store_id = o.store_id AND l.product_id = o.product_id
    AND o.date <= ordered_on AND CAST(ingested_at AS DATE) <= ordered_on AND price > 0
  QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY date DESC, ingested_at DESC, price DESC) = 1
)
SELECT order_line_id, supplier_id, ordered_on, quantity, date AS price_date, price AS list_price,
       CAST(quantity * price AS DECIMAL(38, 2)) AS order_value
FROM lines LEFT JOIN priced USING (order_line_id)
