-- The delivered and the distinct rows of each extract.
-- uses: keyed_rows
WITH delivered AS (
    SELECT 'customer' AS entity, extracted_at, count(*) AS delivered_rows FROM src_customers GROUP BY ALL
    UNION ALL SELECT 'product', extracted_at, count(*) FROM src_products GROUP BY ALL
    UNION ALL SELECT 'order', extracted_at, count(*) FROM src_orders GROUP BY ALL
)
SELECT entity, extracted_at, delivered_rows, count(*) AS stored_rows,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       count(*) FILTER (updated_at > extracted_at) AS future_rows
FROM keyed_rows JOIN delivered USING (entity, extracted_at)
GROUP BY ALL
