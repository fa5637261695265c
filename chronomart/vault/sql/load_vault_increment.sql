-- The rows by which the vault differs from its state before the last load.
-- uses: vault_rows, vault_states
WITH stored AS (
    SELECT * FROM vault_states QUALIFY dense_rank() OVER (ORDER BY extracted_at DESC) = 2
)
SELECT table_name, hash_key, load_date, CASE WHEN s.kind IS NULL THEN 'insert' ELSE 'update' END AS action,
       r.load_end_date
FROM vault_rows r LEFT JOIN stored s USING (table_name, hash_key, load_date)
WHERE s.kind IS NULL OR r.load_end_date IS DISTINCT FROM s.load_end_date
