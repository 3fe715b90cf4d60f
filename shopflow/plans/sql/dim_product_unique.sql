-- One row per product id seen in events or carts: the smallest catalog row (NULLs first), then defaults.
WITH ids AS (
    SELECT product_id FROM summary
    UNION SELECT l.product_id FROM (SELECT unnest(cart_products) AS l FROM summary)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY item_name ASC NULLS FIRST, price ASC NULLS FIRST,
        dimension5 ASC NULLS FIRST, item_category ASC NULLS FIRST, item_category2 ASC NULLS FIRST,
        item_category3 ASC NULLS FIRST, item_category4 ASC NULLS FIRST, item_category5 ASC NULLS FIRST,
        item_category6 ASC NULLS FIRST) AS rn
    FROM product
)
SELECT i.product_id, coalesce(p.item_name, 'Unknown') AS product_name, coalesce(p.price, -1) AS product_price,
       p.item_category AS product_category, p.item_category2 AS product_category_2,
       p.item_category3 AS product_category_3, p.item_category4 AS product_category_4,
       p.item_category5 AS product_category_5, p.item_category6 AS product_category_6,
       coalesce(p.dimension5, 'Not in stock') AS is_available
FROM ids i LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) p ON p.item_id = i.product_id
WHERE i.product_id IS NOT NULL
