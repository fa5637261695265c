-- The key values that several rows of one extract hold.
WITH held AS (
    SELECT 'customer_id' AS column_name, extracted_at, customer_id::VARCHAR AS key_value, to_json(c) AS content
    FROM src_customers c
    UNION ALL SELECT 'product_id', extracted_at, product_id::VARCHAR, to_json(p) FROM src_products p
    UNION ALL SELECT 'product_code', extracted_at, product_code, to_json(p) FROM src_products p
    UNION ALL SELECT 'order_id', extracted_at, order_id::VARCHAR, to_json(o) FROM src_orders o
)
SELECT column_name, extracted_at, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM held
GROUP BY ALL
HAVING count(*) > 1
