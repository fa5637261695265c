-- The keys of the one-eighth sample with their row counts.
-- uses: load_hubs, load_links, load_satellites
WITH customers AS (
    SELECT hub_hk AS hub_customer_hk FROM load_hubs WHERE entity = 'customer' AND hub_hk < '2'
), named AS (
    SELECT unnest(['customer', 'product', 'order']) AS entity,
           unnest([hub_customer_hk, hub_product_hk, hub_order_hk]) AS hub_hk, lnk_order_hk
    FROM customers LEFT JOIN load_links USING (hub_customer_hk)
), sampled AS (
    SELECT entity, hub_hk, count(lnk_order_hk) AS link_count FROM named GROUP BY ALL
)
SELECT entity, hub_hk, business_key, count(*) FILTER (satellite = 'details') AS version_count,
       count(*) FILTER (satellite = 'deleted') AS deletion_count, link_count
FROM sampled JOIN load_hubs USING (entity, hub_hk) JOIN load_satellites USING (entity, hub_hk)
GROUP BY ALL
