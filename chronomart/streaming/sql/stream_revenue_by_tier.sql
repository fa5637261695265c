-- The current, uncancelled orders by the latest tier and category.
-- uses: upsert_current_orders
SELECT customer_tier, product_category, count(*) AS total_orders,
       coalesce(sum(quantity), 0)::BIGINT AS total_units_sold,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue
FROM upsert_current_orders
JOIN (SELECT customer_id, last(tier ORDER BY extracted_at) AS customer_tier FROM src_customers GROUP BY ALL)
    USING (customer_id)
JOIN (SELECT product_id, last(category ORDER BY extracted_at) AS product_category FROM src_products GROUP BY ALL)
    USING (product_id)
WHERE status <> 'cancelled'
GROUP BY ALL
