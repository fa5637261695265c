-- The customer satellite without the personal values of those who stayed deleted.
-- uses: sat_customer_details, sat_deletion_periods
WITH flagged AS (
    SELECT *, hub_customer_hk IN (
        SELECT hub_hk FROM sat_deletion_periods
        WHERE entity = 'customer' AND load_end_date IS NULL AND load_date < '2024-03-25') AS is_erased
    FROM sat_customer_details
)
SELECT hub_customer_hk, load_date, load_end_date, if(is_erased, repeat('0', 32), hash_diff) AS hash_diff,
       if(is_erased, NULL, full_name) AS full_name, if(is_erased, NULL, email) AS email,
       if(is_erased, NULL, phone) AS phone, country, tier, is_erased
FROM flagged
