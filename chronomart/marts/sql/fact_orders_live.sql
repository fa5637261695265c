-- The facts of existing, uncancelled orders under their current link.
-- uses: fact_orders, link_effectivity
SELECT order_id, customer_key, product_key, order_date, quantity, total_amount, status
FROM fact_orders JOIN link_effectivity ON order_key = lnk_order_hk AND is_current
WHERE NOT is_deleted AND status <> 'cancelled'
