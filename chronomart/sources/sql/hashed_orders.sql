-- The distinct order rows with their hash key and change hash.
SELECT DISTINCT *, md5(order_id::VARCHAR) AS hub_hk,
       md5(concat(quantity, '|', unit_price, '|', total_amount, '|', order_date, '|', status)) AS hash_diff
FROM src_orders
