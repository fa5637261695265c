-- A sound vault has no fault but links to customers who are in no extract.
-- uses: vault_table_names, vault_sizes, load_links, hashed_customers
WITH sizes AS (SELECT * FROM vault_sizes QUALIFY extracted_at = max(extracted_at) OVER ())
SELECT table_name, coalesce(row_count, 0) AS row_count, 0::BIGINT AS repeated_keys,
       if(starts_with(table_name, 'hub'), 0, NULL)::BIGINT AS repeated_business_keys, 0::BIGINT AS null_rows,
       if(starts_with(table_name, 'lnk'),
          (SELECT count(*) FROM load_links ANTI JOIN hashed_customers ON hub_hk = hub_customer_hk), 0) AS orphan_rows
FROM vault_table_names LEFT JOIN sizes USING (table_name)
