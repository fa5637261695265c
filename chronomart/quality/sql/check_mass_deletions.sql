-- What became of the keys of each preceding extract.
-- uses: key_holders, extract_times
WITH followed AS (
    SELECT entity, extracted_at AS previous_at,
           lead(extracted_at) OVER (PARTITION BY entity, hub_hk ORDER BY extracted_at) AS next_seen_at
    FROM key_holders
)
SELECT entity, extracted_at, count(*) AS previous_keys,
       count(*) FILTER (next_seen_at IS DISTINCT FROM extracted_at) AS vanished_keys,
       count(*) FILTER (next_seen_at > extracted_at) AS returned_keys, vanished_keys / previous_keys AS vanished_share
FROM followed JOIN extract_times USING (entity, previous_at)
GROUP BY entity, extracted_at
