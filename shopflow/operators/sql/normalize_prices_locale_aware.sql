-- Every non-NULL cart line's price text, the last separator being the decimal mark when 1-2 digits follow.
WITH lines AS (
    SELECT time_stamp, ip, unnest(cart_products) AS line, generate_subscripts(cart_products, 1) AS line_pos
    FROM summary
), parts AS (
    SELECT time_stamp, ip, line_pos, line.price AS price_text,
           regexp_full_match(line.price, '[0-9]([0-9.,''٫ ]*[0-9])?') AS valid,
           regexp_extract(line.price, '^(.*)[.,''٫ ]([0-9]{1,2})$', 1) AS head,
           regexp_extract(line.price, '^(.*)[.,''٫ ]([0-9]{1,2})$', 2) AS tail
    FROM lines WHERE line IS NOT NULL
)
SELECT time_stamp, ip, CAST(line_pos AS BIGINT) AS line_pos, price_text,
       CAST(CASE WHEN valid THEN TRY_CAST(
            CASE WHEN tail <> '' THEN regexp_replace(head, '[.,''٫ ]', '', 'g') || '.' || tail
                 ELSE regexp_replace(price_text, '[.,''٫ ]', '', 'g') END AS DOUBLE) END AS DOUBLE) AS price
FROM parts
