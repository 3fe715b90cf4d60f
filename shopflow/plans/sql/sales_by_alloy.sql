-- Revenue and priced sale count per conformed alloy name of checkout sales, ranked by revenue.
WITH lines AS (
    SELECT time_stamp, ip, unnest(cart_products) AS l FROM summary WHERE collection = 'checkout_success'
), opts AS (
    SELECT time_stamp, ip, l.product_id AS product_id, l.amount AS amount, l.currency AS currency,
           CASE WHEN regexp_full_match(l.price, '[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}') THEN replace(l.price, ',', '')
                ELSE regexp_replace(replace(replace(l.price, '''', ''), '.', ''), '[٫,]', '.', 'g') END AS c,
           unnest(l.option) AS o
    FROM lines WHERE l IS NOT NULL
), grains AS (
    SELECT time_stamp, ip, product_id,
           CASE WHEN regexp_full_match(c, '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(22,6)) END AS price,
           amount, currency,
           max(CASE WHEN o.option_label = 'alloy' THEN o.value_label END) AS alloy,
           max(CASE WHEN o.option_label = 'diamond' THEN o.value_label END) AS diamond
    FROM opts GROUP BY ALL
), fact AS (
    SELECT md5(coalesce(strftime(CAST(to_timestamp(time_stamp) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d'), '')) AS date_key,
           CAST(to_timestamp(time_stamp) AT TIME ZONE 'UTC' AS DATE) AS sale_date,
           md5(coalesce(ip, '')) AS location_key, product_id AS product_key,
           CASE WHEN alloy IS NULL OR alloy = '' THEN 'unknown'
                WHEN regexp_matches(alloy, '[0-9]') THEN
                    regexp_replace(substr(alloy, 1, greatest(1, length(regexp_extract(alloy, '^[^0-9]*')) + 1 - 2)), '[_-]', ' ', 'g')
                    || ' ' || regexp_extract(alloy, '[0-9]+')
                ELSE regexp_replace(alloy, '[_-]', ' ', 'g') END AS alloy_name,
           md5(CASE WHEN alloy IS NULL OR alloy = '' THEN 'unknown'
                WHEN regexp_matches(alloy, '[0-9]') THEN
                    regexp_replace(substr(alloy, 1, greatest(1, length(regexp_extract(alloy, '^[^0-9]*')) + 1 - 2)), '[_-]', ' ', 'g')
                    || ' ' || regexp_extract(alloy, '[0-9]+')
                ELSE regexp_replace(alloy, '[_-]', ' ', 'g') END) AS alloy_key,
           md5(coalesce(diamond, '')) AS diamond_key,
           price, amount, currency, coalesce(r.exchange_rate_to_usd, 1) AS rate,
           round(CAST(price AS DECIMAL(38,6)) * amount * coalesce(r.exchange_rate_to_usd, 1), 2) AS total
    FROM grains LEFT JOIN currency_exchange r ON grains.currency = r.currency_code
)
, g AS (SELECT alloy_name, count(total) AS sales_count, sum(total) AS rev FROM fact GROUP BY alloy_name)
SELECT alloy_name, sales_count, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS BIGINT) AS revenue_rank
FROM g ORDER BY revenue_rank
