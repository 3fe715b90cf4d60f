-- Distinct non-empty category names at any catalog level.
WITH names AS (
    SELECT item_category AS c FROM product UNION SELECT item_category2 FROM product
    UNION SELECT item_category3 FROM product UNION SELECT item_category4 FROM product
    UNION SELECT item_category5 FROM product UNION SELECT item_category6 FROM product
)
SELECT md5(c) AS category_id, c AS category_name FROM names WHERE c IS NOT NULL AND c <> ''
