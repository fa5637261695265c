-- Each link on each load day, with the latest start in the three satellites.
-- uses: load_links, sat_order_details, sat_customer_details, sat_product_details
SELECT lnk_order_hk, snapshot_date,
       (SELECT max(v.load_date) FROM sat_order_details v
        WHERE v.hub_order_hk = l.hub_order_hk AND v.load_date::DATE <= snapshot_date) AS order_ldts,
       (SELECT max(v.load_date) FROM sat_customer_details v
        WHERE v.hub_customer_hk = l.hub_customer_hk AND v.load_date::DATE <= snapshot_date) AS customer_ldts,
       (SELECT max(v.load_date) FROM sat_product_details v
        WHERE v.hub_product_hk = l.hub_product_hk AND v.load_date::DATE <= snapshot_date) AS product_ldts
FROM load_links l
JOIN (SELECT DISTINCT extracted_at::DATE AS snapshot_date FROM src_orders) ON snapshot_date >= l.load_date::DATE
