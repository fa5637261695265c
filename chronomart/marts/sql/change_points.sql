-- Each moment at which a key got a version, was deleted or came back, and whether it was deleted then.
-- uses: load_satellites, sat_deletion_periods
WITH points AS (
    SELECT entity, hub_hk, load_date AS valid_from FROM load_satellites
    UNION
    SELECT entity, hub_hk, restored_at FROM load_satellites WHERE restored_at IS NOT NULL
)
SELECT *, lead(valid_from) OVER (PARTITION BY entity, hub_hk ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current,
       EXISTS (SELECT 1 FROM sat_deletion_periods d
               WHERE d.entity = p.entity AND d.hub_hk = p.hub_hk AND d.load_date <= valid_from
                 AND coalesce(d.load_end_date > valid_from, true)) AS is_deleted
FROM points p
