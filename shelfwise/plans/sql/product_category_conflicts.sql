SELECT product_id, count(DISTINCT category)::BIGINT AS n_categories,
       list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories, count(category)::BIGINT AS n_rows
FROM daily_observations WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(DISTINCT category) >= 2
