SELECT store_id, year(date)::INT AS year,
       coalesce(sum(CASE WHEN month(date) = 1 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "Jan",
       coalesce(sum(CASE WHEN month(date) = 2 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "Feb",
       coalesce(sum(CASE WHEN month(date) = 3 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "Mar",
       coalesce(sum(CASE WHEN month(date) = 4 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "Apr",
       coalesce(sum(CASE WHEN month(date) = 5 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "May",
       coalesce(sum(CASE WHEN month(date) = 6 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "Jun",
       coalesce(sum(CASE WHEN month(date) = 7 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "Jul",
       coalesce(sum(CASE WHEN month(date) = 8 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "Aug",
       coalesce(sum(CASE WHEN month(date) = 9 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "Sep",
       coalesce(sum(CASE WHEN month(date) = 10 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "Oct",
       coalesce(sum(CASE WHEN month(date) = 11 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "Nov",
       coalesce(sum(CASE WHEN month(date) = 12 THEN price * (100 - discount) * units_sold * 0.01 END), 0)::DECIMAL(38,4) AS "Dec"
FROM daily_observations WHERE year(date) IN (2022, 2023) GROUP BY store_id, year(date)
