-- Each customer's tier before and after each month of the calendar.
-- uses: calendars, sat_customer_details
WITH months AS (
    SELECT DISTINCT date_trunc('month', snapshot_date)::DATE AS month_start FROM calendars WHERE entity = 'customer'
), compared AS (
    SELECT month_start, last(tier ORDER BY load_date) FILTER (load_date < month_start) AS from_tier,
           last(tier ORDER BY load_date) AS to_tier, min(load_date) >= month_start AS is_new,
           ['bronze', 'silver', 'gold', 'platinum'] AS tiers
    FROM months JOIN sat_customer_details ON load_date < month_start + INTERVAL 1 MONTH
    GROUP BY month_start, hub_customer_hk
)
SELECT month_start, from_tier, to_tier,
       CASE WHEN is_new THEN 'new'
            WHEN from_tier IS NOT DISTINCT FROM to_tier THEN 'same'
            WHEN list_position(tiers, to_tier) > list_position(tiers, from_tier) THEN 'upgrade'
            WHEN list_position(tiers, to_tier) < list_position(tiers, from_tier) THEN 'downgrade'
            ELSE 'unranked' END AS movement,
       count(*) AS customers
FROM compared
GROUP BY ALL
