-- The order rows by which the table over all extracts differs from that without the last.
-- uses: rebuild_pits, load_satellites
WITH earlier AS (
    SELECT * FROM load_satellites WHERE entity = 'order' AND inserted_at < (SELECT max(extracted_at) FROM src_orders)
), days AS (
    SELECT unnest(generate_series(min(load_date)::DATE, max(load_date)::DATE, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM earlier
), stored AS (
    SELECT hub_hk, snapshot_date,
           max(load_date) FILTER (satellite = 'details' AND load_date::DATE <= snapshot_date) AS details_ldts,
           max(load_date) FILTER (satellite = 'deleted' AND load_date::DATE <= snapshot_date) AS deleted_ldts
    FROM earlier, days
    GROUP BY hub_hk, snapshot_date
)
SELECT p.hub_hk AS hub_order_hk, p.snapshot_date, CASE WHEN s.hub_hk IS NULL THEN 'insert' ELSE 'update' END AS action,
       p.details_ldts, p.deleted_ldts
FROM rebuild_pits p LEFT JOIN stored s ON s.hub_hk = p.hub_hk AND s.snapshot_date = p.snapshot_date
WHERE entity = 'order'
  AND (s.hub_hk IS NULL OR p.details_ldts IS DISTINCT FROM s.details_ldts
       OR p.deleted_ldts IS DISTINCT FROM s.deleted_ldts)
