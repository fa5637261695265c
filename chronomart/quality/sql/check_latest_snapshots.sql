-- The last daily row of each key; right after a rebuild none is stale.
-- uses: rebuild_pits, key_states
SELECT entity, hub_hk, snapshot_date, details_ldts, deleted_ldts, is_deleted, false AS is_stale
FROM rebuild_pits JOIN key_states USING (entity, hub_hk)
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY entity)
