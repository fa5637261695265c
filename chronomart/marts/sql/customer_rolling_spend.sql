-- Each live order with the thirty days of its customer that end on its date.
-- uses: fact_orders_live
SELECT order_id, customer_key, order_date, count(*) OVER recent AS orders_30d,
       (sum(total_amount) OVER recent)::DECIMAL(28, 2) AS spend_30d,
       (order_date - max(order_date) OVER earlier)::INT AS days_since_previous
FROM fact_orders_live
WINDOW recent AS (PARTITION BY customer_key ORDER BY order_date RANGE INTERVAL 29 DAY PRECEDING),
       earlier AS (PARTITION BY customer_key ORDER BY order_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
