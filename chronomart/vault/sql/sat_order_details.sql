-- The order versions with their attributes.
-- uses: stored_versions, hashed_orders
SELECT v.hub_hk AS hub_order_hk, load_date, load_end_date, record_source, v.hash_diff,
       quantity, unit_price, total_amount, order_date, status
FROM stored_versions v JOIN hashed_orders ON order_id = source_id AND extracted_at = inserted_at
WHERE entity = 'order'
