WITH lines AS (SELECT DISTINCT * FROM purchase_orders WHERE quantity >= 1),
arrived AS (
  SELECT order_line_id, sum(quantity) AS n, max(delivered_on) AS last
  FROM (SELECT DISTINCT * FROM supplier_deliveries WHERE quantity >= 1) GROUP BY 1
)
SELECT supplier_id, count(*) AS order_lines, CAST(sum(quantity) AS BIGINT) AS units_ordered,
       CAST(sum(least(quantity, coalesce(n, 0))) AS BIGINT) AS units_delivered,
       round(100.0 * sum(least(quantity, coalesce(n, 0))) / sum(quantity), 2) AS fill_rate_percent,
       round(sum(last - ordered_on) / count(last - ordered_on), 2) AS mean_lead_days
FROM lines LEFT JOIN arrived USING (order_line_id) GROUP BY supplier_id
