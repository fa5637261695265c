-- The changed customer rows that gave no version.
-- uses: hashed_customers, stored_versions
WITH versions AS (SELECT * FROM stored_versions WHERE entity = 'customer')
SELECT b.customer_id, b.extracted_at, b.hash_diff,
       CASE WHEN a.hash_diff = b.hash_diff THEN 'same_hash'
            WHEN EXISTS (SELECT 1 FROM versions v
                         WHERE v.hub_hk = b.hub_hk AND v.hash_diff = b.hash_diff AND v.inserted_at < b.extracted_at)
                THEN 'revert'
            ELSE 'same_stamp' END AS reason
FROM hashed_customers b
ASOF JOIN hashed_customers a ON a.customer_id = b.customer_id AND b.extracted_at > a.extracted_at
ANTI JOIN versions added ON added.hub_hk = b.hub_hk AND added.inserted_at = b.extracted_at
WHERE [a.full_name, a.email, a.phone, a.country, a.tier]
      IS DISTINCT FROM [b.full_name, b.email, b.phone, b.country, b.tier]
