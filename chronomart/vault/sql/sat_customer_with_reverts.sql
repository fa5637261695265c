-- The customer versions when each row is compared with the current version only.
-- uses: hashed_customers
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY hub_hk ORDER BY extracted_at) AS arrival FROM hashed_customers
), walk AS (
    SELECT hub_hk, arrival, true AS is_stored, hash_diff AS current_hash, [updated_at] AS stamps
    FROM numbered WHERE arrival = 1
    UNION ALL
    SELECT n.hub_hk, n.arrival,
           n.hash_diff <> w.current_hash AND NOT list_contains(w.stamps, n.updated_at) AS is_new,
           CASE WHEN is_new AND n.updated_at > list_max(w.stamps) THEN n.hash_diff ELSE w.current_hash END,
           CASE WHEN is_new THEN list_append(w.stamps, n.updated_at) ELSE w.stamps END
    FROM walk w JOIN numbered n ON n.hub_hk = w.hub_hk AND n.arrival = w.arrival + 1
)
SELECT hub_hk AS hub_customer_hk, updated_at AS load_date,
       lead(updated_at) OVER (PARTITION BY hub_hk ORDER BY updated_at) AS load_end_date,
       'src.customers' AS record_source, hash_diff, full_name, email, phone, country, tier
FROM numbered JOIN walk USING (hub_hk, arrival)
WHERE is_stored
