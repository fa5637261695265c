-- The distinct product rows with their hash key and change hash. DuckDB does not expand the sharp s.
SELECT DISTINCT *, md5(upper(replace(trim(product_code, ' '), 'ß', 'SS'))) AS hub_hk,
       md5(concat(product_name, '|', category, '|', unit_price, '|', currency, '|', is_active)) AS hash_diff
FROM src_products
