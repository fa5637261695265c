-- The rows whose stamp, but not whose values, an earlier version has.
-- uses: key_holders, stored_versions
SELECT k.entity, k.hub_hk, k.extracted_at, v.load_date, v.hash_diff AS stored_hash_diff,
       k.hash_diff AS rejected_hash_diff
FROM key_holders k
JOIN stored_versions v
    ON v.entity = k.entity AND v.hub_hk = k.hub_hk AND v.load_date = k.updated_at AND v.inserted_at < k.extracted_at
ANTI JOIN stored_versions w
    ON w.entity = k.entity AND w.hub_hk = k.hub_hk AND w.hash_diff = k.hash_diff AND w.inserted_at < k.extracted_at
