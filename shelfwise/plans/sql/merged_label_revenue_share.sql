WITH r AS (
  SELECT category, region, CAST(price * (100 - discount) * units_sold AS DECIMAL(38, 2)) / 100 AS rev FROM daily_observations
), v AS (SELECT 'category' AS dimension, category AS spelling, rev FROM r UNION ALL SELECT 'region', region, rev FROM r),
s AS (SELECT dimension, spelling, count(*) AS n, sum(rev) AS rev FROM v GROUP BY ALL),
m AS (
  SELECT dimension, lower(strip_accents(nfc_normalize(trim(spelling)))) AS name,
         first(spelling ORDER BY n DESC, spelling) AS label, count(spelling) AS spellings, sum(rev) AS rev
  FROM s GROUP BY ALL
)
SELECT dimension, label, spellings, round(rev, 2) AS revenue, round(100 * rev / (SELECT sum(rev) FROM r), 2) AS percent_of_total_revenue FROM m
