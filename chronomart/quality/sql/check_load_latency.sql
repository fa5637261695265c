-- The age of each load's versions on arrival.
-- uses: stored_versions, extract_times
SELECT entity, extracted_at, count(*) AS version_count,
       count(*) FILTER (load_date <= previous_at) AS backdated_versions,
       count(*) FILTER (load_date > extracted_at) AS future_versions,
       avg(epoch_us(extracted_at) - epoch_us(load_date)) / 3.6e9 AS avg_age_hours,
       max(epoch_us(extracted_at) - epoch_us(load_date)) / 3.6e9 AS max_age_hours
FROM (SELECT *, inserted_at AS extracted_at FROM stored_versions) JOIN extract_times USING (entity, extracted_at)
GROUP BY entity, extracted_at
