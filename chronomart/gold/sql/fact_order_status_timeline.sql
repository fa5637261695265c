-- Each order version once per link. A hundredth of an hour has 36,000,000 microseconds.
-- uses: load_links, sat_order_details, key_states
WITH periods AS (
    SELECT hub_order_hk, status, load_date AS status_start, coalesce(load_end_date, '2024-04-08') AS status_end,
           epoch_us(status_end) - epoch_us(status_start) AS micros,
           if(load_end_date IS NULL, if(status IN ('delivered', 'cancelled'), 'final', 'in_progress'), 'completed')
               AS status_state
    FROM sat_order_details
)
SELECT business_key AS order_id, hub_customer_hk AS customer_key, hub_product_hk AS product_key,
       status, status_start, status_end,
       if(status_state = 'in_progress', NULL, (micros + sign(micros) * 18000000) // 36000000 * 0.01)::DECIMAL(18, 2)
           AS duration_hours,
       status_state,
       row_number() OVER (PARTITION BY hub_hk ORDER BY status_start, hub_customer_hk, hub_product_hk)
           AS status_step_number
FROM periods
LEFT JOIN load_links USING (hub_order_hk)
JOIN key_states ON entity = 'order' AND hub_hk = hub_order_hk
