-- Largest alloy, diamond, pearl and stone value per event grain over non-NULL top-level options.
WITH o AS (
    SELECT time_stamp, ip, product_id, currency, collection, unnest(option) AS e FROM summary
)
SELECT time_stamp, ip, product_id, currency, collection,
       max(CASE WHEN e.option_label = 'alloy' THEN e.value_label ELSE e.alloy END) AS alloy_value,
       max(CASE WHEN e.option_label = 'diamond' THEN e.value_label ELSE e.diamond END) AS diamond_value,
       max(CASE WHEN e.option_label = 'pearl' THEN e.value_label ELSE e.pearlcolor END) AS pearl_value,
       max(CASE WHEN starts_with(e.option_label, 'stone') THEN e.value_label ELSE e.stone END) AS stone_value
FROM o
WHERE e IS NOT NULL
GROUP BY ALL
