-- Reference result of dim_date in DuckDB SQL, after the shared table expressions.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
    dayname(d) AS day_of_week, monthname(d) AS month_name, month(d) AS month_number, quarter(d) AS quarter,
    year(d) AS year, CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM generate_series(
    CAST(least(DATE '2022-01-01', (SELECT min(load_date) FROM loads)) AS TIMESTAMP),
    CAST(greatest(DATE '2024-12-31', (SELECT max(load_date) FROM loads)) AS TIMESTAMP),
    INTERVAL 1 DAY) g(d)
