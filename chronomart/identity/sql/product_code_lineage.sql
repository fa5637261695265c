-- Every key that each product key can reach through shared product ids.
-- uses: hashed_products
WITH RECURSIVE carried AS (
    SELECT DISTINCT hub_hk, product_id FROM hashed_products
), reachable AS (
    SELECT hub_hk AS hub_product_hk, hub_hk FROM carried
    UNION
    SELECT r.hub_product_hk, b.hub_hk FROM reachable r JOIN carried a USING (hub_hk) JOIN carried b USING (product_id)
)
SELECT hub_product_hk, min(product_id) AS family_id, count(DISTINCT hub_hk) AS family_keys,
       count(DISTINCT product_id) AS family_products
FROM reachable JOIN carried USING (hub_hk)
GROUP BY ALL
