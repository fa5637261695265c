-- Each customer's open version.
-- uses: sat_customer_details, key_states, calendars
SELECT hub_hk AS customer_key, business_key AS customer_id, full_name, email, phone, country, tier,
       (SELECT max(snapshot_date) FROM calendars WHERE entity = 'customer') AS valid_as_of, is_deleted, deleted_at
FROM sat_customer_details JOIN key_states ON entity = 'customer' AND hub_hk = hub_customer_hk
WHERE load_end_date IS NULL
