-- The streams give the links of the batch load.
-- uses: load_links
SELECT lnk_order_hk, hub_order_hk, hub_customer_hk, hub_product_hk FROM load_links
