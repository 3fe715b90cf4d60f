-- Every non-NULL cart line's price text read by the shop's fixed rule.
WITH lines AS (
    SELECT time_stamp, ip, unnest(cart_products) AS line, generate_subscripts(cart_products, 1) AS line_pos
    FROM summary
), cleaned AS (
    SELECT time_stamp, ip, line_pos, line.price AS price_text,
           CASE WHEN regexp_full_match(line.price, '[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}')
                THEN replace(line.price, ',', '')
                ELSE regexp_replace(replace(replace(line.price, '''', ''), '.', ''), '[٫,]', '.', 'g')
           END AS c
    FROM lines WHERE line IS NOT NULL
)
SELECT time_stamp, ip, CAST(line_pos AS BIGINT) AS line_pos, price_text,
       CAST(CASE WHEN regexp_full_match(c, '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(c AS DOUBLE) END AS DOUBLE) AS price
FROM cleaned
