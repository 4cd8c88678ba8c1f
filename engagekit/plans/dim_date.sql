-- Calendar days 2024-01-01 to 2030-12-31 with calendar attributes.
SELECT CAST(d AS DATE) AS date_day,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS iso_week,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(isodow(d) AS INTEGER) AS iso_day_of_week,
       strftime(d, '%A') AS day_name,
       CAST(date_trunc('month', d) AS DATE) AS month_start,
       CAST(last_day(d) AS DATE) AS month_end,
       isodow(d) >= 6 AS is_weekend
FROM range(DATE '2024-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
