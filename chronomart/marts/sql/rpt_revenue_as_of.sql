-- The bridge followed to its three versions and summed.
-- uses: bridge_orders
SELECT snapshot_date, tier AS customer_tier, category AS product_category, count(*) AS total_orders,
       sum(quantity)::BIGINT AS total_units_sold, sum(total_amount)::DECIMAL(28, 2) AS total_revenue
FROM bridge_orders
JOIN load_links l USING (lnk_order_hk)
JOIN sat_order_details o ON o.hub_order_hk = l.hub_order_hk AND o.load_date = order_ldts
JOIN sat_customer_details c ON c.hub_customer_hk = l.hub_customer_hk AND c.load_date = customer_ldts
JOIN sat_product_details p ON p.hub_product_hk = l.hub_product_hk AND p.load_date = product_ldts
WHERE status <> 'cancelled'
GROUP BY ALL
