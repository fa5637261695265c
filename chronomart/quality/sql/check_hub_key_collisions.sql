-- The spellings of the product keys that have several.
-- uses: hashed_products, load_hubs
SELECT hub_hk AS hub_product_hk, product_code, min(extracted_at) AS first_extracted_at,
       max(extracted_at) AS last_extracted_at, count(DISTINCT product_id) AS product_ids,
       bool_and(product_code = business_key) AS kept_in_hub
FROM hashed_products JOIN load_hubs USING (hub_hk)
WHERE entity = 'product'
GROUP BY hub_hk, product_code
QUALIFY count(*) OVER (PARTITION BY hub_hk) > 1
