-- Each link with its order's open version.
-- uses: load_links, sat_order_details, key_states
SELECT lnk_order_hk AS order_key, hub_customer_hk AS customer_key, hub_product_hk AS product_key,
       business_key AS order_id, order_date, quantity, unit_price, total_amount, status,
       load_links.load_date AS order_loaded_at, is_deleted, deleted_at
FROM load_links
JOIN sat_order_details USING (hub_order_hk)
JOIN key_states ON entity = 'order' AND hub_hk = hub_order_hk
WHERE load_end_date IS NULL
