-- The verdict on each offered customer, with the values of accepted ones.
-- uses: parsed_records
WITH typed AS (
    SELECT record_id, fault, field['customer_id']::BIGINT AS customer_id, field['full_name'] AS full_name,
           field['email'] AS email, field['phone'] AS phone, field['country'] AS country, field['tier'] AS tier,
           field['created_at']::TIMESTAMP AS created_at, field['updated_at']::TIMESTAMP AS updated_at
    FROM parsed_records WHERE entity = 'customer'
), present AS (
    SELECT * FROM src_customers QUALIFY extracted_at = max(extracted_at) OVER ()
), judged AS (
    SELECT record_id, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN customer_id IN (SELECT customer_id FROM present)
          OR record_id > min(record_id) OVER (PARTITION BY fault, customer_id) THEN 'duplicate'
        ELSE 'accepted' END AS verdict
    FROM typed
)
SELECT j.*, t.* EXCLUDE (record_id, fault)
FROM judged j LEFT JOIN typed t ON t.record_id = j.record_id AND j.verdict = 'accepted'
