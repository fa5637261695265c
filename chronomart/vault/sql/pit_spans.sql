-- The daily rows folded together; pointers never return to an earlier value.
-- uses: rebuild_pits
SELECT entity, hub_hk, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, details_ldts, deleted_ldts
FROM rebuild_pits
GROUP BY ALL
