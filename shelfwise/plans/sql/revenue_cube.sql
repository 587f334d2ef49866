WITH o AS (
  SELECT region, category, CAST(date_trunc('month', date) AS DATE) AS month, units_sold,
         CAST(price * (100 - discount) * units_sold AS DECIMAL(38, 2)) / 100 AS rev
  FROM current_observations
), spelled AS (
  SELECT dimension, spelling, count(*) AS n
  FROM (SELECT 'region' AS dimension, region AS spelling FROM o UNION ALL SELECT 'category', category FROM o) GROUP BY ALL
), label AS (
  SELECT dimension, spelling, first(spelling) OVER (
    PARTITION BY dimension, lower(strip_accents(nfc_normalize(trim(spelling)))) ORDER BY n DESC, spelling) AS label
  FROM spelled WHERE spelling IS NOT NULL
), named AS (
  SELECT r.label AS region, c.label AS category, month, units_sold, rev
  FROM o LEFT JOIN label r ON r.dimension = 'region' AND r.spelling = o.region
  LEFT JOIN label c ON c.dimension = 'category' AND c.spelling = o.category
)
SELECT grouping(region) = 0 AS by_region, grouping(category) = 0 AS by_category, grouping(month) = 0 AS by_month, region, category, month,
       count(*) AS n_observations, CAST(sum(units_sold) AS BIGINT) AS units, CAST(sum(rev) AS DECIMAL(38, 4)) AS revenue
FROM named GROUP BY CUBE (region, category, month)
