-- Product ids seen in events or carts, left-joined to every catalog row with that id, with defaults.
WITH ids AS (
    SELECT product_id FROM summary
    UNION SELECT l.product_id FROM (SELECT unnest(cart_products) AS l FROM summary)
)
SELECT i.product_id, coalesce(p.item_name, 'Unknown') AS product_name, coalesce(p.price, -1) AS product_price,
       p.item_category AS product_category, p.item_category2 AS product_category_2,
       p.item_category3 AS product_category_3, p.item_category4 AS product_category_4,
       p.item_category5 AS product_category_5, p.item_category6 AS product_category_6,
       coalesce(p.dimension5, 'Not in stock') AS is_available
FROM ids i LEFT JOIN product p ON p.item_id = i.product_id
WHERE i.product_id IS NOT NULL
