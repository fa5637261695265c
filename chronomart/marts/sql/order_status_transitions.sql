-- The moves between consecutive spells of equal status.
-- uses: sat_order_details
WITH spells AS (
    SELECT * FROM sat_order_details
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY hub_order_hk ORDER BY load_date)
)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
       count(DISTINCT a.hub_order_hk) AS order_count, count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS share,
       avg(epoch_us(b.load_date) - epoch_us(a.load_date)) / 3.6e9 AS avg_hours
FROM spells a ASOF JOIN spells b ON a.hub_order_hk = b.hub_order_hk AND a.load_date < b.load_date
GROUP BY a.status, b.status
