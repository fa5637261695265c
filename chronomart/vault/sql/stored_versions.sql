-- The rows that become versions, found by walking each key through its extracts.
-- uses: key_holders
WITH RECURSIVE walk AS (
    SELECT entity, hub_hk, arrival, true AS is_stored, [hash_diff] AS hashes, [updated_at] AS stamps
    FROM key_holders WHERE arrival = 1
    UNION ALL
    SELECT k.entity, k.hub_hk, k.arrival,
           NOT (list_contains(w.hashes, k.hash_diff) OR list_contains(w.stamps, k.updated_at)) AS is_new,
           CASE WHEN is_new THEN list_append(w.hashes, k.hash_diff) ELSE w.hashes END,
           CASE WHEN is_new THEN list_append(w.stamps, k.updated_at) ELSE w.stamps END
    FROM walk w JOIN key_holders k ON k.entity = w.entity AND k.hub_hk = w.hub_hk AND k.arrival = w.arrival + 1
)
SELECT entity, hub_hk, source_id, updated_at AS load_date,
       lead(updated_at) OVER (PARTITION BY entity, hub_hk ORDER BY updated_at) AS load_end_date,
       'src.' || entity || 's' AS record_source, hash_diff, extracted_at AS inserted_at
FROM key_holders JOIN walk USING (entity, hub_hk, arrival)
WHERE is_stored
