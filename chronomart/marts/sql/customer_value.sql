-- The undeleted customers ranked by live revenue.
-- uses: fact_orders_live, dim_customer
WITH valued AS (
    SELECT customer_key, customer_id, tier, count(order_id) AS order_count,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM dim_customer LEFT JOIN fact_orders_live USING (customer_key)
    WHERE NOT is_deleted
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS position, (sum(revenue) OVER ranking)::DECIMAL(28, 2) AS cumulative_revenue
FROM valued
WINDOW ranking AS (ORDER BY revenue DESC, customer_key)
