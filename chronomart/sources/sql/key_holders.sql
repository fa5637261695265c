-- The row with the lowest id for each key and extract, numbered by arrival.
-- uses: keyed_rows
SELECT *, dense_rank() OVER (PARTITION BY entity, hub_hk ORDER BY extracted_at) AS arrival
FROM keyed_rows
QUALIFY source_id = min(source_id) OVER (PARTITION BY entity, hub_hk, extracted_at)
