-- The link that each order gives in each extract which also holds its product.
-- uses: hashed_orders, hashed_products
SELECT o.hub_hk AS hub_order_hk, md5(o.customer_id::VARCHAR) AS hub_customer_hk, p.hub_hk AS hub_product_hk,
       md5(hub_order_hk || '||' || hub_customer_hk || '||' || hub_product_hk) AS lnk_order_hk,
       extracted_at, o.created_at
FROM hashed_orders o JOIN hashed_products p USING (product_id, extracted_at)
