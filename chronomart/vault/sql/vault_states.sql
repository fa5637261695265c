-- The rows of the vault after each load, with the end dates they had then.
-- uses: vault_rows, extract_times
SELECT t.extracted_at, r.* REPLACE (
    CASE WHEN kind = 'details'
             THEN lead(load_date) OVER (PARTITION BY extracted_at, table_name, hash_key ORDER BY load_date)
         WHEN load_end_date <= extracted_at THEN load_end_date END AS load_end_date)
FROM (SELECT DISTINCT extracted_at FROM extract_times) t JOIN vault_rows r ON r.inserted_at <= t.extracted_at
