-- The uncancelled facts summed by tier, category and product name; the mean is taken in whole cents.
-- uses: fact_orders, dim_customer, dim_product
WITH totals AS (
    SELECT tier AS customer_tier, category AS product_category, product_name, count(*) AS total_orders,
           sum(quantity)::BIGINT AS total_units_sold, sum(total_amount)::DECIMAL(28, 2) AS total_revenue_usd
    FROM fact_orders JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)
    WHERE status <> 'cancelled'
    GROUP BY ALL
)
SELECT *, (((total_revenue_usd * 200)::HUGEINT + sign(total_revenue_usd) * total_orders) // (2 * total_orders) * 0.01)
              ::DECIMAL(18, 2) AS avg_order_value
FROM totals
