-- The row counts of the seven published objects.
-- uses: dim_customer, dim_product, fact_orders, fact_order_status_timeline
-- uses: rpt_revenue_by_tier_and_category, rpt_order_status_durations, rpt_customer_tier_history
SELECT 'dim_customer' AS view_name, count(*) AS row_count, count(*) FILTER (is_deleted) AS deleted_rows
FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), count(*) FILTER (is_deleted) FROM dim_product
UNION ALL SELECT 'fact_orders', count(*), count(*) FILTER (is_deleted) FROM fact_orders
UNION ALL SELECT 'fact_order_status_timeline', count(*), NULL FROM fact_order_status_timeline
UNION ALL SELECT 'rpt_revenue_by_tier_and_category', count(*), NULL FROM rpt_revenue_by_tier_and_category
UNION ALL SELECT 'rpt_order_status_durations', count(*), NULL FROM rpt_order_status_durations
UNION ALL SELECT 'rpt_customer_tier_history', count(*), count(*) FILTER (is_deleted) FROM rpt_customer_tier_history
