-- Each offered record's verdict on its form, and the map `field` of its values as text.
WITH declared(entity, name, form, max_length, required, fallback) AS (
    VALUES ('customer', 'customer_id', 'bigint', NULL, true, NULL),
           ('customer', 'full_name', 'text', 120, true, NULL),
           ('customer', 'email', 'text', 200, true, NULL),
           ('customer', 'phone', 'text', 30, false, NULL),
           ('customer', 'country', 'text', 80, false, NULL),
           ('customer', 'tier', 'text', 20, false, NULL),
           ('product', 'product_id', 'bigint', NULL, true, NULL),
           ('product', 'product_code', 'text', 30, true, NULL),
           ('product', 'product_name', 'text', 200, true, NULL),
           ('product', 'category', 'text', 80, false, NULL),
           ('product', 'unit_price', 'price', NULL, true, NULL),
           ('product', 'currency', 'text', 3, true, 'USD'),
           ('product', 'is_active', 'boolean', NULL, true, 'true'),
           ('order', 'order_id', 'bigint', NULL, true, NULL),
           ('order', 'customer_id', 'bigint', NULL, true, NULL),
           ('order', 'product_id', 'bigint', NULL, true, NULL),
           ('order', 'quantity', 'int', NULL, true, '1'),
           ('order', 'unit_price', 'price', NULL, true, NULL),
           ('order', 'total_amount', 'amount', NULL, true, NULL),
           ('order', 'order_date', 'date', NULL, true, NULL),
           ('order', 'status', 'text', 30, true, 'pending'),
           (NULL, 'created_at', 'timestamp', NULL, true, NULL),
           (NULL, 'updated_at', 'timestamp', NULL, true, NULL)
), records AS (
    SELECT DISTINCT record_id, entity, received_at,
           CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS object
    FROM intake_records
), members AS (
    SELECT record_id, member.key AS name, last(member.value ->> '$' ORDER BY member.id) AS text
    FROM records, json_each(object) AS member
    GROUP BY ALL
), filled AS (
    SELECT r.record_id, r.entity, r.object, d.* EXCLUDE (entity),
           CASE WHEN m.name IS NOT NULL THEN m.text
                WHEN d.form = 'timestamp' THEN r.received_at::VARCHAR
                ELSE d.fallback END AS text
    FROM records r
    JOIN declared d ON coalesce(d.entity, r.entity) = r.entity
    LEFT JOIN members m ON m.record_id = r.record_id AND m.name = d.name
), checked AS (
    SELECT *, CASE form
        WHEN 'text' THEN length(text) <= max_length
        WHEN 'boolean' THEN text IN ('true', 'false')
        WHEN 'int' THEN text ~ '^-?[0-9]+$' AND TRY_CAST(text AS INT) IS NOT NULL
        WHEN 'bigint' THEN text ~ '^-?[0-9]+$' AND TRY_CAST(text AS BIGINT) IS NOT NULL
        WHEN 'price' THEN text ~ '^-?[0-9]+(\.[0-9]+)?$'
             AND coalesce(abs(TRY_CAST(text AS DECIMAL(38, 2))) < 1e8, false)
        WHEN 'amount' THEN text ~ '^-?[0-9]+(\.[0-9]+)?$'
             AND coalesce(abs(TRY_CAST(text AS DECIMAL(38, 2))) < 1e10, false)
        WHEN 'date' THEN text ~ '^\d{4}-\d\d-\d\d$' AND text >= '0001' AND TRY_CAST(text AS DATE) IS NOT NULL
        ELSE text ~ '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
             AND text >= '0001' AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL
        END AS is_sound
    FROM filled
)
SELECT record_id, entity,
       CASE WHEN bool_and(object IS NULL) THEN 'malformed'
            WHEN bool_or(text IS NOT NULL AND NOT is_sound) THEN 'bad_value'
            WHEN bool_or(text IS NULL AND required) THEN 'missing' END AS fault,
       map(list(name ORDER BY name), list(CASE WHEN is_sound THEN text END ORDER BY name)) AS field
FROM checked
GROUP BY ALL
