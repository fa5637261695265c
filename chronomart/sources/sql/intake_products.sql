-- The verdict on each offered product, with the values of accepted ones.
-- uses: parsed_records
WITH typed AS (
    SELECT record_id, fault, field['product_id']::BIGINT AS product_id, field['product_code'] AS product_code,
           field['product_name'] AS product_name, field['category'] AS category,
           field['unit_price']::DECIMAL(10, 2) AS unit_price, field['currency'] AS currency,
           field['is_active']::BOOLEAN AS is_active,
           field['created_at']::TIMESTAMP AS created_at, field['updated_at']::TIMESTAMP AS updated_at
    FROM parsed_records WHERE entity = 'product'
), present AS (
    SELECT * FROM src_products QUALIFY extracted_at = max(extracted_at) OVER ()
), judged AS (
    SELECT record_id, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN product_id IN (SELECT product_id FROM present)
          OR product_code IN (SELECT product_code FROM present)
          OR record_id > min(record_id) OVER (PARTITION BY fault, product_id)
          OR record_id > min(record_id) OVER (PARTITION BY fault, product_code) THEN 'duplicate'
        ELSE 'accepted' END AS verdict
    FROM typed
)
SELECT j.*, t.* EXCLUDE (record_id, fault)
FROM judged j LEFT JOIN typed t ON t.record_id = j.record_id AND j.verdict = 'accepted'
