-- The version that each customer had at each of its change points.
-- uses: change_points, sat_customer_details
SELECT hub_hk AS customer_key, valid_from, valid_to, is_current, full_name, email, phone, country, tier, is_deleted
FROM change_points ASOF LEFT JOIN sat_customer_details ON hub_hk = hub_customer_hk AND valid_from >= load_date
WHERE entity = 'customer'
