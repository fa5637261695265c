-- The text values that are longer than declared.
WITH measured AS (
    SELECT 'customer' AS entity, customer_id AS source_id, extracted_at,
           unnest(['full_name', 'email', 'phone', 'country', 'tier']) AS column_name,
           unnest([120, 200, 30, 80, 20]) AS declared_length,
           length(unnest([full_name, email, phone, country, tier]))::INT AS actual_length
    FROM src_customers
    UNION
    SELECT 'product', product_id, extracted_at, unnest(['product_code', 'product_name', 'category', 'currency']),
           unnest([50, 200, 80, 3]), length(unnest([product_code, product_name, category, currency]))::INT
    FROM src_products
    UNION
    SELECT 'order', order_id, extracted_at, 'status', 30, length(status)::INT FROM src_orders
)
SELECT * FROM measured WHERE actual_length > declared_length
