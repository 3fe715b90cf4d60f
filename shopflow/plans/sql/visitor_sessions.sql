-- Visits: an IP's distinct events with at most 1,800 seconds between neighbours.
WITH events AS (
    SELECT DISTINCT * FROM summary WHERE ip IS NOT NULL AND time_stamp IS NOT NULL
), gaps AS (
    SELECT *, coalesce(time_stamp - lag(time_stamp) OVER (PARTITION BY ip ORDER BY time_stamp), 9999) AS gap FROM events
), numbered AS (
    SELECT *, sum(CASE WHEN gap > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip ORDER BY time_stamp RANGE UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT ip, min(time_stamp), max(time_stamp), count(*), count(DISTINCT product_id),
       coalesce(bool_or(collection = 'checkout_success'), false)
FROM numbered GROUP BY ip, visit
