-- The distinct complete key combinations of the line items.
WITH hashed AS (
    SELECT DISTINCT md5(l_orderkey::VARCHAR) AS hub_order_hk, md5(l_partkey::VARCHAR) AS hub_part_hk,
                    md5(l_suppkey::VARCHAR) AS hub_supplier_hk
    FROM lineitem
)
SELECT md5(hub_order_hk || '||' || hub_part_hk || '||' || hub_supplier_hk) AS link_hk, *,
       TIMESTAMP '2024-04-08' AS load_date, 'src.lineitem' AS record_source
FROM hashed
WHERE link_hk IS NOT NULL
