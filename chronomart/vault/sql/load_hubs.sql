-- Each key as its earliest extract gives it.
-- uses: key_holders
SELECT entity, hub_hk, business_key, created_at AS load_date, 'src.' || entity || 's' AS record_source
FROM key_holders WHERE arrival = 1
