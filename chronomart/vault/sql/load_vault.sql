-- What each load added to each entity, and the totals it left.
-- uses: vault_states, vault_sizes, extract_times
SELECT s.extracted_at, s.entity,
       count(*) FILTER (kind = 'hub' AND inserted_at = s.extracted_at) AS hubs_inserted,
       count(*) FILTER (kind = 'details' AND inserted_at = s.extracted_at) AS versions_inserted,
       count(*) FILTER (kind = 'deleted' AND inserted_at = s.extracted_at) AS deletions_opened,
       count(*) FILTER (kind = 'deleted' AND load_end_date = s.extracted_at) AS deletions_closed,
       CASE WHEN s.entity = 'order' THEN count(*) FILTER (kind = 'link' AND inserted_at = s.extracted_at) END
           AS links_inserted,
       count(load_end_date) FILTER (kind = 'details') AS versions_closed,
       any_value(z.row_count) AS pit_rows
FROM vault_states s
JOIN extract_times USING (entity, extracted_at)
JOIN vault_sizes z ON z.extracted_at = s.extracted_at AND z.table_name = 'pit_' || s.entity
GROUP BY s.extracted_at, s.entity
