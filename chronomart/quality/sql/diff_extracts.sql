-- Each extract joined to the one before by source id.
-- uses: extract_times
WITH texts AS (
    SELECT 'customer' AS entity, customer_id AS source_id, extracted_at, updated_at,
           ['full_name', 'email', 'phone', 'country', 'tier', 'created_at'] AS names,
           [full_name, email, phone, country, tier, created_at::VARCHAR] AS content
    FROM src_customers
    UNION
    SELECT 'product', product_id, extracted_at, updated_at,
           ['product_code', 'product_name', 'category', 'unit_price', 'currency', 'is_active', 'created_at'],
           [product_code, product_name, category, unit_price::VARCHAR, currency, is_active::VARCHAR,
            created_at::VARCHAR]
    FROM src_products
    UNION
    SELECT 'order', order_id, extracted_at, updated_at,
           ['customer_id', 'product_id', 'quantity', 'unit_price', 'total_amount',
            'order_date', 'status', 'created_at'],
           [customer_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR, total_amount::VARCHAR,
            order_date::VARCHAR, status, created_at::VARCHAR]
    FROM src_orders
), earlier AS (
    SELECT r.* REPLACE (t.extracted_at AS extracted_at)
    FROM texts r JOIN extract_times t ON t.entity = r.entity AND t.previous_at = r.extracted_at
), compared AS (
    SELECT entity, source_id, extracted_at, a.updated_at AS old_stamp, b.updated_at AS new_stamp,
           list_filter(b.names, lambda name, i: a.content[i] IS DISTINCT FROM b.content[i]) AS differing
    FROM earlier a FULL JOIN texts b USING (entity, source_id, extracted_at)
)
SELECT entity, source_id, extracted_at,
       CASE WHEN old_stamp IS NULL THEN 'insert'
            WHEN new_stamp IS NULL THEN 'delete'
            WHEN len(differing) > 0 THEN 'update'
            WHEN old_stamp <> new_stamp THEN 'touch' END AS change,
       if(change = 'update', array_to_string(differing, ','), NULL) AS changed_columns
FROM compared
WHERE change IS NOT NULL
