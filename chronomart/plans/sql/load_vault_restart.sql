-- The table sizes before and after the last load.
-- uses: vault_table_names, vault_sizes
WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY extracted_at DESC) AS age FROM vault_sizes)
SELECT table_name, coalesce(max(row_count) FILTER (age = 2), 0) AS rows_after_stop,
       coalesce(max(row_count) FILTER (age = 1), 0) AS rows_after_restart, rows_after_restart AS rows_after_rerun
FROM vault_table_names LEFT JOIN aged USING (table_name)
GROUP BY table_name
