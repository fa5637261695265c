-- The distinct rows of all three tables in one form.
-- uses: hashed_customers, hashed_products, hashed_orders
SELECT 'customer' AS entity, hub_hk, customer_id AS source_id, customer_id::VARCHAR AS business_key,
       extracted_at, created_at, updated_at, hash_diff
FROM hashed_customers
UNION ALL
SELECT 'product', hub_hk, product_id, product_code, extracted_at, created_at, updated_at, hash_diff
FROM hashed_products
UNION ALL
SELECT 'order', hub_hk, order_id, order_id::VARCHAR, extracted_at, created_at, updated_at, hash_diff
FROM hashed_orders
