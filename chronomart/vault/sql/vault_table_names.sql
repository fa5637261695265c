-- The thirteen tables of the vault.
SELECT replace(pattern, 'X', entity) AS table_name
FROM (VALUES ('hub_X'), ('sat_X_details'), ('sat_X_deleted'), ('pit_X')) patterns(pattern),
     (VALUES ('customer'), ('product'), ('order')) entities(entity)
UNION ALL
SELECT 'lnk_order_customer_product'
