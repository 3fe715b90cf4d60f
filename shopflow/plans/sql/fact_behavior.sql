-- Behaviour fact: cart options and top-level options pivoted per grain, keys and local-currency totals.
WITH lines AS (SELECT time_stamp, ip, collection, unnest(cart_products) AS l FROM summary),
carts AS (
    SELECT time_stamp, ip, collection, l.product_id AS product_id, l.amount AS amount, l.currency AS currency,
           l.price AS price_text, unnest(l.option) AS o
    FROM lines WHERE l IS NOT NULL
), tops AS (
    SELECT time_stamp, ip, collection, product_id, currency, unnest(option) AS e FROM summary
), rows AS (
    SELECT time_stamp, ip, product_id, amount, currency, price_text, collection,
           o.option_label AS option_label, o.value_label AS value_label,
           NULL::VARCHAR AS alloy, NULL::VARCHAR AS diamond, NULL::VARCHAR AS pearlcolor, NULL::VARCHAR AS stone
    FROM carts
    UNION ALL
    SELECT time_stamp, ip, product_id, 0, currency, '0.00', collection,
           e.option_label, e.value_label, e.alloy, e.diamond, e.pearlcolor, e.stone
    FROM tops
), cleaned AS (
    SELECT *, CASE WHEN regexp_full_match(price_text, '[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}') THEN replace(price_text, ',', '')
                   ELSE regexp_replace(replace(replace(price_text, '''', ''), '.', ''), '[٫,]', '.', 'g') END AS c
    FROM rows
), grains AS (
    SELECT time_stamp, ip, product_id,
           CASE WHEN regexp_full_match(c, '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(22,6)) END AS price,
           amount, currency, collection,
           max(CASE WHEN option_label = 'alloy' THEN value_label ELSE alloy END) AS alloy,
           max(CASE WHEN option_label = 'diamond' THEN value_label ELSE diamond END) AS diamond,
           max(CASE WHEN option_label = 'pearl' THEN value_label ELSE pearlcolor END) AS pearl,
           max(CASE WHEN starts_with(option_label, 'stone') THEN value_label ELSE stone END) AS stone
    FROM cleaned GROUP BY ALL
)
SELECT CAST(to_timestamp(time_stamp) AT TIME ZONE 'UTC' AS DATE) AS date_key,
       md5(coalesce(ip, '')) AS location_key, product_id AS product_key,
       md5(CASE WHEN alloy IS NULL OR alloy = '' THEN 'unknown'
            WHEN regexp_matches(alloy, '[0-9]') THEN
                regexp_replace(substr(alloy, 1, greatest(1, length(regexp_extract(alloy, '^[^0-9]*')) + 1 - 2)), '[_-]', ' ', 'g')
                || ' ' || regexp_extract(alloy, '[0-9]+')
            ELSE regexp_replace(alloy, '[_-]', ' ', 'g') END) AS alloy_key,
       md5(coalesce(diamond, '')) AS diamond_key, md5(coalesce(pearl, '')) AS pearl_key,
       md5(coalesce(stone, '')) AS stone_key,
       CAST(price AS DOUBLE) AS price, amount, currency, collection,
       CAST(round(CAST(price AS DECIMAL(38,6)) * amount, 2) AS DOUBLE) AS total_price
FROM grains
