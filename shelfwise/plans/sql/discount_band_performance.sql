SELECT CASE WHEN discount = 0 THEN 'No Discount (0%)' WHEN discount BETWEEN 1 AND 5 THEN 'Low Discount (1-5%)'
  WHEN discount BETWEEN 6 AND 10 THEN 'Moderate Discount (6-10%)' WHEN discount BETWEEN 11 AND 15 THEN 'High Discount (11-15%)'
  WHEN discount BETWEEN 16 AND 20 THEN 'Very High Discount (16-20%)' END AS discount_range, round(avg(units_sold), 2)::DOUBLE AS avg_units_sold, round(avg(price * (100 - discount) * units_sold * 0.01), 2)::DOUBLE AS avg_revenue, count(*)::BIGINT AS num_sales_events
FROM daily_observations GROUP BY ALL
