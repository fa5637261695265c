-- The log's latest change at each extract's moment against that extract.
WITH logged AS (
    SELECT order_id, extracted_at, change_id, change_kind <> 'delete' AS in_log,
           (customer_id, product_id, quantity, unit_price, total_amount, order_date, status) AS content
    FROM order_changes JOIN (SELECT DISTINCT extracted_at FROM src_orders) ON changed_at <= extracted_at
    QUALIFY row_number() OVER (PARTITION BY order_id, extracted_at ORDER BY change_id DESC) = 1
), extracted AS (
    SELECT DISTINCT order_id, extracted_at, true AS in_extract,
           (customer_id, product_id, quantity, unit_price, total_amount, order_date, status) AS content
    FROM src_orders
)
SELECT order_id, extracted_at,
       CASE WHEN in_log AND in_extract THEN if(l.content IS DISTINCT FROM e.content, 'different', NULL)
            WHEN in_log THEN 'only_in_log'
            WHEN in_extract THEN 'only_in_extract' END AS finding,
       change_id
FROM logged l FULL JOIN extracted e USING (order_id, extracted_at)
WHERE finding IS NOT NULL
