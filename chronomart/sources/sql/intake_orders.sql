-- The verdict on each offered order, with the values of accepted ones.
-- uses: parsed_records, keyed_rows, extract_times
WITH typed AS (
    SELECT record_id, fault, field['order_id']::BIGINT AS order_id, field['customer_id']::BIGINT AS customer_id,
           field['product_id']::BIGINT AS product_id, field['quantity']::INT AS quantity,
           field['unit_price']::DECIMAL(10, 2) AS unit_price, field['total_amount']::DECIMAL(12, 2) AS total_amount,
           field['order_date']::DATE AS order_date, field['status'] AS status,
           field['created_at']::TIMESTAMP AS created_at, field['updated_at']::TIMESTAMP AS updated_at
    FROM parsed_records WHERE entity = 'order'
), present AS (
    SELECT entity, source_id FROM keyed_rows JOIN extract_times USING (entity, extracted_at) WHERE is_last
), related AS (
    SELECT record_id, order_id, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN customer_id NOT IN (SELECT source_id FROM present WHERE entity = 'customer')
          OR product_id NOT IN (SELECT source_id FROM present WHERE entity = 'product') THEN 'unknown_reference'
        END AS fault
    FROM typed
), judged AS (
    SELECT record_id, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN order_id IN (SELECT source_id FROM present WHERE entity = 'order')
          OR record_id > min(record_id) OVER (PARTITION BY fault, order_id) THEN 'duplicate'
        ELSE 'accepted' END AS verdict
    FROM related
)
SELECT j.*, t.* EXCLUDE (record_id, fault)
FROM judged j LEFT JOIN typed t ON t.record_id = j.record_id AND j.verdict = 'accepted'
