-- Each customer id as either table first gives it.
WITH mentions AS (
    SELECT customer_id, extracted_at, created_at, 'src.customers' AS record_source FROM src_customers
    UNION ALL
    SELECT customer_id, extracted_at, created_at, 'src.orders' FROM src_orders
)
SELECT md5(customer_id::VARCHAR) AS hub_customer_hk, customer_id::VARCHAR AS customer_bk, created_at AS load_date,
       record_source, extracted_at AS first_seen_at,
       (SELECT min(c.extracted_at) FROM src_customers c WHERE c.customer_id = m.customer_id) AS details_arrived_at
FROM mentions m
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at, record_source, created_at) = 1
