-- The rows of all six satellites.
-- uses: stored_versions, sat_deletion_periods
SELECT entity, 'details' AS satellite, hub_hk, load_date, record_source, hash_diff, inserted_at, NULL AS restored_at
FROM stored_versions
UNION ALL
SELECT entity, 'deleted', hub_hk, load_date, record_source, NULL, load_date, load_end_date FROM sat_deletion_periods
