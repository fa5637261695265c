-- Each product code's open version.
-- uses: sat_product_details, key_states
SELECT hub_hk AS product_key, business_key AS product_code, product_name, category, unit_price, currency, is_active,
       is_deleted, deleted_at
FROM sat_product_details JOIN key_states ON entity = 'product' AND hub_hk = hub_product_hk
WHERE load_end_date IS NULL
