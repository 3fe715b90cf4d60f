-- Diamond values of top-level options (labelled 'diamond' or unlabelled) and cart options labelled 'diamond'.
WITH tops AS (SELECT unnest(option) AS e FROM summary),
lines AS (SELECT unnest(cart_products) AS l FROM summary),
carts AS (SELECT unnest(l.option) AS o FROM lines WHERE l IS NOT NULL),
vals AS (
    SELECT coalesce(e.value_label, e.diamond) AS v FROM tops
    WHERE e IS NULL OR e.option_label = 'diamond' OR e.option_label IS NULL
    UNION SELECT coalesce(o.value_label, 'unknown') FROM carts WHERE o.option_label = 'diamond'
)
SELECT md5(coalesce(v, '')) AS diamond_key, v AS diamond_value_label FROM vals
