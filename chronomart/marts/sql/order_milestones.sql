-- The first version in each status per order. A hundredth of an hour has 36,000,000 microseconds.
-- uses: sat_order_details, load_hubs
WITH reached AS (
    SELECT business_key AS order_id, h.load_date AS placed_at,
           min(v.load_date) FILTER (status = 'shipped') AS shipped_at,
           min(v.load_date) FILTER (status = 'delivered') AS delivered_at,
           min(v.load_date) FILTER (status = 'cancelled') AS cancelled_at,
           arg_max(status, v.load_date) AS current_status
    FROM sat_order_details v JOIN load_hubs h ON entity = 'order' AND hub_hk = hub_order_hk
    GROUP BY ALL
), timed AS (
    SELECT *, epoch_us(shipped_at) - epoch_us(placed_at) AS waiting,
           epoch_us(delivered_at) - epoch_us(shipped_at) AS moving
    FROM reached
)
SELECT order_id, placed_at, shipped_at, delivered_at, cancelled_at,
       ((waiting + sign(waiting) * 18000000) // 36000000 * 0.01)::DECIMAL(18, 2) AS hours_to_ship,
       ((moving + sign(moving) * 18000000) // 36000000 * 0.01)::DECIMAL(18, 2) AS hours_in_transit, current_status
FROM timed
