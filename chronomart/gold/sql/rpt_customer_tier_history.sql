-- The customer versions with a ranked tier as steps. A tenth of a day has 8,640,000,000 microseconds.
-- uses: sat_customer_details, key_states
WITH ranked AS (
    SELECT *, list_position(['bronze', 'silver', 'gold', 'platinum'], tier) AS height,
           epoch_us(coalesce(load_end_date, '2024-04-08')) - epoch_us(load_date) AS micros
    FROM sat_customer_details JOIN key_states ON entity = 'customer' AND hub_hk = hub_customer_hk
    WHERE height IS NOT NULL
)
SELECT business_key AS customer_id, full_name, row_number() OVER steps AS tier_step,
       lag(tier) OVER steps AS previous_tier, tier AS current_tier,
       coalesce(['downgrade', 'lateral', 'upgrade'][sign(height - lag(height) OVER steps) + 2], 'initial')
           AS change_direction,
       load_date AS tier_start, load_end_date AS tier_end,
       ((micros + sign(micros) * 4320000000) // 8640000000 * 0.1)::DECIMAL(18, 1) AS days_in_tier,
       load_end_date IS NULL AS is_current_tier, count(*) OVER (PARTITION BY hub_hk) AS total_tier_changes,
       is_deleted, deleted_at
FROM ranked
WINDOW steps AS (PARTITION BY hub_hk ORDER BY load_date)
