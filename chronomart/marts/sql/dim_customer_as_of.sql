-- The customers as they stood just before 2024-02-29.
-- uses: sat_customer_details, sat_deletion_periods, load_hubs
SELECT hub_customer_hk AS customer_key, business_key AS customer_id, v.load_date AS version_start,
       full_name, email, phone, country, tier, p.load_date IS NOT NULL AS is_deleted, p.load_date AS deleted_at
FROM sat_customer_details v
JOIN load_hubs h ON h.entity = 'customer' AND h.hub_hk = hub_customer_hk
LEFT JOIN sat_deletion_periods p
    ON p.entity = 'customer' AND p.hub_hk = hub_customer_hk
   AND p.load_date < '2024-02-29' AND coalesce(p.load_end_date >= '2024-02-29', true)
WHERE v.load_date < '2024-02-29'
QUALIFY v.load_date = max(v.load_date) OVER (PARTITION BY hub_customer_hk)
