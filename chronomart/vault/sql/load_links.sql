-- Each link as its earliest extract gives it.
-- uses: link_sightings
SELECT lnk_order_hk, hub_order_hk, hub_customer_hk, hub_product_hk,
       arg_min(created_at, extracted_at) AS load_date, 'src.orders' AS record_source
FROM link_sightings
GROUP BY ALL
