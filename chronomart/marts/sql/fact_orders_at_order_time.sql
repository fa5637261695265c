-- Each fact with the customer and product versions last started when it was placed.
-- uses: fact_orders, sat_customer_details, sat_product_details
SELECT order_key, order_id, order_loaded_at AS ordered_at, total_amount, c.load_date AS customer_ldts, tier, country,
       p.load_date AS product_ldts, category, p.unit_price AS list_price
FROM fact_orders
ASOF LEFT JOIN sat_customer_details c ON customer_key = hub_customer_hk AND order_loaded_at >= c.load_date
ASOF LEFT JOIN sat_product_details p ON product_key = hub_product_hk AND order_loaded_at >= p.load_date
