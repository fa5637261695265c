-- The live orders summed over every subset of month, country and category.
-- uses: fact_orders_live, dim_customer, dim_product
WITH described AS (
    SELECT f.*, date_trunc('month', order_date)::DATE AS order_month, country, category
    FROM fact_orders_live f LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_product USING (product_key)
)
SELECT grouping(order_month, country, category)::INT AS rolled_up, order_month, country, category,
       count(*) AS order_count, count(DISTINCT customer_key) AS buyers, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM described
GROUP BY CUBE (order_month, country, category)
HAVING count(*) > 0
