-- The distinct customer rows with their hash key and change hash.
SELECT DISTINCT *, md5(customer_id::VARCHAR) AS hub_hk,
       md5(concat(full_name, '|', email, '|', phone, '|', country, '|', tier)) AS hash_diff
FROM src_customers
