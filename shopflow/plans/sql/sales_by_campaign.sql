-- Each sale with the latest campaign touch of its IP at or before its second.
WITH opts AS (
    SELECT time_stamp, ip, l.product_id AS product_id, l.amount AS amount, l.currency AS currency,
           CASE WHEN regexp_full_match(l.price, '[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}') THEN replace(l.price, ',', '')
                ELSE regexp_replace(replace(replace(l.price, '''', ''), '.', ''), '[٫,]', '.', 'g') END AS c,
           unnest(l.option) AS o
    FROM (SELECT time_stamp, ip, unnest(cart_products) AS l FROM summary WHERE collection = 'checkout_success')
    WHERE l IS NOT NULL
), grains AS (
    SELECT DISTINCT time_stamp, ip, product_id, amount, currency,
           CASE WHEN regexp_full_match(c, '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(22,6)) END AS price
    FROM opts
), sales AS (
    SELECT row_number() OVER () AS sale, time_stamp, ip,
           round(CAST(price AS DECIMAL(38,6)) * amount * coalesce(r.exchange_rate_to_usd, 1), 2) AS total
    FROM grains LEFT JOIN currency_exchange r ON grains.currency = r.currency_code
), touches AS (
    SELECT DISTINCT ip, time_stamp, utm_source, utm_medium FROM summary
    WHERE ip IS NOT NULL AND time_stamp IS NOT NULL AND utm_source NOT IN ('', 'None', 'False')
), credited AS (
    SELECT s.sale, s.total, t.utm_source, t.utm_medium,
           row_number() OVER (PARTITION BY s.sale ORDER BY t.time_stamp DESC NULLS LAST, t.utm_source DESC NULLS LAST,
                              t.utm_medium DESC NULLS LAST) AS place
    FROM sales s LEFT JOIN touches t ON s.ip = t.ip AND t.time_stamp <= s.time_stamp
)
SELECT utm_source, utm_medium, count(total), CAST(sum(total) AS DOUBLE) FROM credited WHERE place = 1 GROUP BY ALL
