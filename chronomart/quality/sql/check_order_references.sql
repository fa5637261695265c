-- The customer and product ids of orders that their own extract lacks.
-- uses: keyed_rows
WITH named AS (
    SELECT DISTINCT order_id, extracted_at, unnest(['customer', 'product']) AS parent,
                    unnest([customer_id, product_id]) AS parent_id
    FROM src_orders
)
SELECT n.*,
       CASE WHEN bool_or(k.extracted_at < n.extracted_at) THEN 'seen_before'
            WHEN bool_or(k.extracted_at > n.extracted_at) THEN 'arrives_later'
            ELSE 'never_seen' END AS finding,
       min(k.extracted_at) FILTER (k.extracted_at > n.extracted_at) AS next_seen_at
FROM named n LEFT JOIN keyed_rows k ON k.entity = n.parent AND k.source_id = n.parent_id
GROUP BY ALL
HAVING count(*) FILTER (k.extracted_at = n.extracted_at) = 0
