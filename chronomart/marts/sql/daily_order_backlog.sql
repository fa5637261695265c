-- The point-in-time rows of undeleted orders followed to their versions.
-- uses: rebuild_pits, sat_order_details, sat_deletion_periods
SELECT snapshot_date, status, count(*) AS order_count, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DECIMAL(28, 2) AS amount
FROM rebuild_pits p
JOIN sat_order_details v ON p.entity = 'order' AND v.hub_order_hk = p.hub_hk AND v.load_date = p.details_ldts
ANTI JOIN sat_deletion_periods d
    ON d.entity = p.entity AND d.hub_hk = p.hub_hk AND d.load_date::DATE <= snapshot_date
   AND coalesce(d.load_end_date::DATE, 'infinity') > snapshot_date
GROUP BY ALL
