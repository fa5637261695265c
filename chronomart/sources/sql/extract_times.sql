-- Each entity's extracts with the one before.
-- uses: keyed_rows
SELECT entity, extracted_at,
       lag(extracted_at) OVER (PARTITION BY entity ORDER BY extracted_at) AS previous_at,
       extracted_at = max(extracted_at) OVER (PARTITION BY entity) AS is_last
FROM (SELECT DISTINCT entity, extracted_at FROM keyed_rows)
