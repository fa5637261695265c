-- A period starts at each extract that lacks a key of the extract before.
-- uses: key_holders, extract_times
SELECT k.entity, k.hub_hk, t.extracted_at AS load_date,
       (SELECT min(later.extracted_at) FROM key_holders later
        WHERE later.entity = k.entity AND later.hub_hk = k.hub_hk AND later.extracted_at > t.extracted_at
       ) AS load_end_date,
       'src.' || k.entity || 's#delete_detector' AS record_source, true AS is_deleted
FROM key_holders k
JOIN extract_times t ON t.entity = k.entity AND t.previous_at = k.extracted_at
ANTI JOIN key_holders kept ON kept.entity = k.entity AND kept.hub_hk = k.hub_hk AND kept.extracted_at = t.extracted_at
