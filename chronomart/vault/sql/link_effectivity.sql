-- The runs of equal links of each order.
-- uses: link_sightings
WITH starts AS (
    SELECT * FROM link_sightings
    QUALIFY lnk_order_hk IS DISTINCT FROM lag(lnk_order_hk) OVER (PARTITION BY hub_order_hk ORDER BY extracted_at)
)
SELECT hub_order_hk, extracted_at AS effective_from,
       lead(extracted_at) OVER (PARTITION BY hub_order_hk ORDER BY extracted_at) AS effective_to,
       lnk_order_hk, effective_to IS NULL AS is_current
FROM starts
