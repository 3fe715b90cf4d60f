-- Distinct viewers, cart visitors and buyers of each product.
WITH viewers AS (
    SELECT DISTINCT product_id, ip FROM summary WHERE collection = 'view_product_detail' AND ip IS NOT NULL
), carts AS (
    SELECT DISTINCT product_id, ip FROM summary WHERE collection = 'add_to_cart_action' AND ip IS NOT NULL
), buyers AS (
    SELECT DISTINCT l.product_id AS product_id, ip
    FROM (SELECT ip, unnest(cart_products) AS l FROM summary WHERE collection = 'checkout_success' AND ip IS NOT NULL)
), products AS (
    SELECT product_id FROM viewers UNION SELECT product_id FROM carts UNION SELECT product_id FROM buyers
), counts AS (
    SELECT product_id,
           (SELECT count(*) FROM viewers v WHERE v.product_id = p.product_id) AS viewers,
           (SELECT count(*) FROM carts c WHERE c.product_id = p.product_id) AS cart_visitors,
           (SELECT count(*) FROM buyers b WHERE b.product_id = p.product_id) AS buyers,
           (SELECT count(*) FROM viewers v JOIN buyers b USING (product_id, ip) WHERE v.product_id = p.product_id) AS "both"
    FROM products p WHERE product_id IS NOT NULL
)
SELECT product_id, viewers, cart_visitors, buyers, "both" / nullif(viewers, 0) FROM counts
