-- The verdict on each extract. Committed extracts have no clash, so their versions are the first rows of each hash.
-- uses: keyed_rows, link_sightings
WITH RECURSIVE loads AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS step
    FROM (SELECT DISTINCT extracted_at FROM keyed_rows)
), walk AS (
    SELECT 0::BIGINT AS step, 0::BIGINT AS code_collisions, 0::BIGINT AS version_clashes, 0::BIGINT AS orphan_orders,
           []::TIMESTAMP[] AS kept
    UNION ALL (
        WITH next_load AS (SELECT l.step, l.extracted_at, w.kept FROM walk w JOIN loads l ON l.step = w.step + 1),
        offered AS (SELECT k.* FROM keyed_rows k JOIN next_load USING (extracted_at)),
        stored AS (
            SELECT entity, hub_hk, business_key, hash_diff, arg_min(updated_at, k.extracted_at) AS updated_at
            FROM keyed_rows k JOIN next_load ON list_contains(kept, k.extracted_at)
            GROUP BY ALL
        ), counted AS (
            SELECT step, extracted_at, kept,
                (SELECT count(*) FROM (
                    SELECT hub_hk FROM offered o LEFT JOIN stored s USING (entity, hub_hk) WHERE entity = 'product'
                    GROUP BY hub_hk HAVING count(DISTINCT source_id) > 1 OR bool_or(o.business_key <> s.business_key)
                )) AS collisions,
                (SELECT count(*) FROM offered
                 SEMI JOIN stored same_stamp USING (entity, hub_hk, updated_at)
                 ANTI JOIN stored same_values USING (entity, hub_hk, hash_diff)) AS clashes,
                (SELECT count(*) FROM link_sightings SEMI JOIN next_load USING (extracted_at)
                 WHERE hub_customer_hk NOT IN (SELECT hub_hk FROM offered WHERE entity = 'customer'
                                               UNION SELECT hub_hk FROM stored WHERE entity = 'customer')) AS orphans
            FROM next_load
        )
        SELECT step, collisions, clashes, orphans,
               CASE WHEN collisions + clashes + orphans = 0 THEN list_append(kept, extracted_at) ELSE kept END
        FROM counted
    )
)
SELECT extracted_at, code_collisions, version_clashes, orphan_orders, list_contains(kept, extracted_at) AS committed,
       (SELECT count(DISTINCT (entity, hub_hk, hash_diff)) FROM keyed_rows k WHERE list_contains(kept, k.extracted_at))
           AS versions_stored
FROM walk JOIN loads USING (step)
