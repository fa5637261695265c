-- The rows of the last extracts that differ from their key's open version.
-- uses: key_holders, extract_times, stored_versions
SELECT k.entity, k.hub_hk, k.hash_diff AS source_hash_diff, v.hash_diff AS vault_hash_diff,
       k.updated_at AS source_updated_at, v.load_date AS vault_load_date, m.load_date AS matching_load_date
FROM key_holders k
JOIN extract_times t ON t.entity = k.entity AND t.extracted_at = k.extracted_at AND t.is_last
JOIN stored_versions v ON v.entity = k.entity AND v.hub_hk = k.hub_hk AND v.load_end_date IS NULL
LEFT JOIN stored_versions m ON m.entity = k.entity AND m.hub_hk = k.hub_hk AND m.hash_diff = k.hash_diff
WHERE k.hash_diff <> v.hash_diff
