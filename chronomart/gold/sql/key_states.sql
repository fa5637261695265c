-- Each key with its spelling, and the first extract after its last appearance.
-- uses: key_holders, extract_times
WITH seen AS (
    SELECT entity, hub_hk, arg_min(business_key, extracted_at) AS business_key, max(extracted_at) AS last_seen_at
    FROM key_holders GROUP BY ALL
)
SELECT s.entity, hub_hk, business_key, t.extracted_at IS NOT NULL AS is_deleted, t.extracted_at AS deleted_at
FROM seen s LEFT JOIN extract_times t ON t.entity = s.entity AND t.previous_at = s.last_seen_at
