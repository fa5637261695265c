-- The row count of each non-empty vault table after each load.
-- uses: vault_states
SELECT extracted_at, table_name, count(*) AS row_count FROM vault_states GROUP BY ALL
UNION ALL
SELECT extracted_at, 'pit_' || entity,
       count(*) FILTER (kind = 'hub')
           * (max(load_date::DATE) FILTER (kind <> 'hub') - min(load_date::DATE) FILTER (kind <> 'hub') + 1)
FROM vault_states WHERE kind <> 'link' GROUP BY ALL
