-- One row per distinct event second with its UTC calendar attributes, keyed on the MD5 of its date.
WITH s AS (SELECT DISTINCT time_stamp FROM summary),
d AS (SELECT time_stamp, CAST(to_timestamp(time_stamp) AT TIME ZONE 'UTC' AS DATE) AS dt FROM s)
SELECT md5(coalesce(strftime(dt, '%Y-%m-%d'), '')) AS date_key, dt AS date_time, time_stamp, dt AS full_date,
       CAST(year(dt) AS BIGINT) AS year, CAST(month(dt) AS BIGINT) AS month, CAST(quarter(dt) AS BIGINT) AS quarter,
       CAST(day(dt) AS BIGINT) AS day_of_month, CAST(dayofweek(dt) + 1 AS BIGINT) AS day_of_week,
       dayname(dt) AS day_of_week_string, left(dayname(dt), 3) AS day_of_week_short,
       CASE WHEN dayofweek(dt) + 1 BETWEEN 2 AND 6 THEN 'Weekday' ELSE 'Weekend' END AS is_weekday_or_weekend
FROM d
