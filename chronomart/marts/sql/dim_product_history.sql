-- The version that each product code had at each of its change points.
-- uses: change_points, sat_product_details
SELECT hub_hk AS product_key, valid_from, valid_to, is_current,
       product_name, category, unit_price, currency, is_active, is_deleted
FROM change_points ASOF LEFT JOIN sat_product_details ON hub_hk = hub_product_hk AND valid_from >= load_date
WHERE entity = 'product'
