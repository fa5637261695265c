-- The links known at each load, with the versions that had last become current, summed like the standard report.
-- uses: extract_times, link_sightings, stored_versions
WITH links AS (
    SELECT hub_order_hk, hub_customer_hk, hub_product_hk, min(extracted_at) AS known_at FROM link_sightings GROUP BY ALL
), became_current AS (
    SELECT entity, source_id, inserted_at FROM stored_versions
    QUALIFY load_date = max(load_date) OVER (PARTITION BY entity, hub_hk ORDER BY inserted_at)
), orders AS (
    SELECT * FROM hashed_orders SEMI JOIN became_current
        ON entity = 'order' AND source_id = order_id AND inserted_at = extracted_at
), customers AS (
    SELECT * FROM hashed_customers SEMI JOIN became_current
        ON entity = 'customer' AND source_id = customer_id AND inserted_at = extracted_at
), products AS (
    SELECT * FROM hashed_products SEMI JOIN became_current
        ON entity = 'product' AND source_id = product_id AND inserted_at = extracted_at
)
SELECT t.extracted_at, tier AS customer_tier, category AS product_category, count(*) AS total_orders,
       sum(quantity)::BIGINT AS total_units_sold, sum(total_amount)::DECIMAL(28, 2) AS total_revenue
FROM (SELECT DISTINCT extracted_at FROM extract_times) t
JOIN links ON known_at <= t.extracted_at
ASOF JOIN orders o ON o.hub_hk = hub_order_hk AND t.extracted_at >= o.extracted_at
ASOF JOIN customers c ON c.hub_hk = hub_customer_hk AND t.extracted_at >= c.extracted_at
ASOF JOIN products p ON p.hub_hk = hub_product_hk AND t.extracted_at >= p.extracted_at
WHERE status <> 'cancelled'
GROUP BY ALL
