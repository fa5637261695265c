-- Every date from an entity's first satellite row to its last.
-- uses: load_satellites
SELECT entity,
       unnest(generate_series(min(load_date)::DATE, max(load_date)::DATE, INTERVAL 1 DAY))::DATE AS snapshot_date
FROM load_satellites
GROUP BY entity
