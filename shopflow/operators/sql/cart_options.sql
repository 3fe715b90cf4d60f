-- Every option of every non-NULL cart line, with 1-based line and option positions.
WITH lines AS (
    SELECT time_stamp, ip, collection, unnest(cart_products) AS line,
           generate_subscripts(cart_products, 1) AS line_pos
    FROM summary
), opts AS (
    SELECT time_stamp, ip, collection, line_pos, line.product_id AS product_id, line.amount AS amount,
           line.price AS price, line.currency AS currency,
           unnest(line.option) AS o, generate_subscripts(line.option, 1) AS option_pos
    FROM lines WHERE line IS NOT NULL
)
SELECT time_stamp, ip, collection, CAST(line_pos AS BIGINT) AS line_pos, CAST(option_pos AS BIGINT) AS option_pos,
       product_id, amount, price, currency, o.option_label AS option_label, o.value_label AS value_label
FROM opts
