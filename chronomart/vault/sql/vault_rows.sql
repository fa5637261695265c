-- The rows of all hubs, satellites and links with the load that added each.
-- uses: key_holders, stored_versions, sat_deletion_periods, link_sightings
SELECT 'hub_' || entity AS table_name, entity, 'hub' AS kind, hub_hk AS hash_key,
       created_at AS load_date, NULL AS load_end_date, extracted_at AS inserted_at
FROM key_holders WHERE arrival = 1
UNION ALL
SELECT 'sat_' || entity || '_details', entity, 'details', hub_hk, load_date, load_end_date, inserted_at
FROM stored_versions
UNION ALL
SELECT 'sat_' || entity || '_deleted', entity, 'deleted', hub_hk, load_date, load_end_date, load_date
FROM sat_deletion_periods
UNION ALL
SELECT 'lnk_order_customer_product', 'order', 'link', lnk_order_hk,
       arg_min(created_at, extracted_at), NULL, min(extracted_at)
FROM link_sightings GROUP BY lnk_order_hk
