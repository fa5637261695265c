-- The customer versions with their attributes.
-- uses: stored_versions, hashed_customers
SELECT v.hub_hk AS hub_customer_hk, load_date, load_end_date, record_source, v.hash_diff,
       full_name, email, phone, country, tier
FROM stored_versions v JOIN hashed_customers ON customer_id = source_id AND extracted_at = inserted_at
WHERE entity = 'customer'
