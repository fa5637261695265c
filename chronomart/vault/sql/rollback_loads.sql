-- The rows by which the vault differs from its state at the rollback's target.
-- uses: vault_rows, vault_states
WITH target AS (
    SELECT * FROM vault_states WHERE extracted_at <= '2024-03-20' QUALIFY extracted_at = max(extracted_at) OVER ()
)
SELECT table_name, hash_key, load_date, CASE WHEN t.kind IS NULL THEN 'remove' ELSE 'reset' END AS action,
       t.load_end_date
FROM vault_rows r LEFT JOIN target t USING (table_name, hash_key, load_date)
WHERE t.kind IS NULL OR r.load_end_date IS DISTINCT FROM t.load_end_date
