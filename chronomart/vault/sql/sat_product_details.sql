-- The product versions with their attributes.
-- uses: stored_versions, hashed_products
SELECT v.hub_hk AS hub_product_hk, load_date, load_end_date, record_source, v.hash_diff,
       product_name, category, unit_price, currency, is_active
FROM stored_versions v JOIN hashed_products ON product_id = source_id AND extracted_at = inserted_at
WHERE entity = 'product'
