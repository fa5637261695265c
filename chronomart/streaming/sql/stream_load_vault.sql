-- Each key's satellite rows, counted.
-- uses: load_satellites
SELECT entity, hub_hk, count(*) FILTER (satellite = 'details') AS version_count,
       count(*) FILTER (satellite = 'deleted') AS deletion_count,
       max(load_date) FILTER (satellite = 'details') AS current_load_date,
       arg_max(hash_diff, load_date) FILTER (satellite = 'details') AS current_hash_diff,
       max(load_date) FILTER (satellite = 'deleted' AND restored_at IS NULL) AS deleted_at
FROM load_satellites
GROUP BY ALL
