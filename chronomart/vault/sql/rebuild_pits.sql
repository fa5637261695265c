-- For each key and calendar date, the latest start in each satellite.
-- uses: calendars, load_satellites
SELECT entity, hub_hk, snapshot_date,
       max(load_date) FILTER (satellite = 'details' AND load_date::DATE <= snapshot_date) AS details_ldts,
       max(load_date) FILTER (satellite = 'deleted' AND load_date::DATE <= snapshot_date) AS deleted_ldts
FROM load_satellites JOIN calendars USING (entity)
GROUP BY entity, hub_hk, snapshot_date
