-- Each version ends at the least later start of its key.
-- uses: stored_versions
SELECT entity, hub_hk, load_date,
       (SELECT min(later.load_date) FROM stored_versions later
        WHERE later.entity = v.entity AND later.hub_hk = v.hub_hk AND later.load_date > v.load_date) AS load_end_date
FROM stored_versions v
