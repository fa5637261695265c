-- The rows behind the revenue report by the first reason to doubt them.
-- uses: fact_orders, dim_customer, dim_product, link_effectivity
SELECT CASE WHEN is_current IS NULL THEN 'superseded_link'
            WHEN f.is_deleted THEN 'deleted_order'
            WHEN c.is_deleted THEN 'deleted_customer'
            WHEN p.is_deleted THEN 'deleted_product'
            ELSE 'sound' END AS cause,
       currency, count(*) AS fact_rows, sum(total_amount)::DECIMAL(28, 2) AS amount
FROM fact_orders f
JOIN dim_customer c USING (customer_key)
JOIN dim_product p USING (product_key)
LEFT JOIN link_effectivity ON lnk_order_hk = order_key AND is_current
WHERE status <> 'cancelled'
GROUP BY ALL
