-- Every non-NULL checkout cart line in US dollars: exact price x amount x rate rounded to cents.
WITH lines AS (
    SELECT time_stamp, ip, unnest(cart_products) AS l, generate_subscripts(cart_products, 1) AS line_pos
    FROM summary WHERE collection = 'checkout_success'
), cleaned AS (
    SELECT time_stamp, ip, line_pos, l.product_id AS product_id, l.amount AS amount, l.currency AS currency,
           CASE WHEN regexp_full_match(l.price, '[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}') THEN replace(l.price, ',', '')
                ELSE regexp_replace(replace(replace(l.price, '''', ''), '.', ''), '[٫,]', '.', 'g') END AS c
    FROM lines WHERE l IS NOT NULL
), priced AS (
    SELECT *, CASE WHEN regexp_full_match(c, '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(22,6)) END AS p
    FROM cleaned
)
SELECT time_stamp, ip, CAST(line_pos AS BIGINT) AS line_pos, product_id, CAST(p AS DOUBLE) AS price, amount, currency,
       CAST(coalesce(r.exchange_rate_to_usd, 1) AS DOUBLE) AS exchange_rate_to_usd,
       CAST(round(CAST(p AS DECIMAL(38,6)) * amount * coalesce(r.exchange_rate_to_usd, 1), 2) AS DOUBLE) AS total_price
FROM priced LEFT JOIN currency_exchange r ON priced.currency = r.currency_code
