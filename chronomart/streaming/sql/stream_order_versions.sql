-- The changes whose hash differs from their predecessor's.
WITH hashed AS (
    SELECT DISTINCT order_id, change_id, changed_at AS load_date, change_kind = 'delete' AS is_deleted,
           if(is_deleted, NULL, status) AS status,
           if(is_deleted, NULL, md5(concat(quantity, '|', unit_price, '|', total_amount, '|', order_date, '|', status)))
               AS hash_diff
    FROM order_changes
), versions AS (
    SELECT * FROM hashed
    WINDOW history AS (PARTITION BY order_id ORDER BY change_id)
    QUALIFY row_number() OVER history = 1 OR hash_diff IS DISTINCT FROM lag(hash_diff) OVER history
)
SELECT order_id, change_id, load_date, lead(load_date) OVER (PARTITION BY order_id ORDER BY change_id) AS load_end_date,
       hash_diff, status, is_deleted
FROM versions
