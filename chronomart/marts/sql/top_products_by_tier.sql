-- The five products with most live revenue in each tier and category.
-- uses: fact_orders_live, dim_customer, dim_product
SELECT tier AS customer_tier, category AS product_category,
       (row_number() OVER (PARTITION BY tier, category ORDER BY sum(total_amount) DESC, product_key))::INT AS position,
       product_key, product_code, product_name, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DECIMAL(28, 2) AS revenue,
       (sum(sum(total_amount)) OVER (PARTITION BY tier, category))::DECIMAL(28, 2) AS group_revenue
FROM fact_orders_live JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)
GROUP BY tier, category, product_key, product_code, product_name
QUALIFY position <= 5
