-- Each price change with the version that every order of the product had at that moment.
-- uses: sat_product_details, sat_order_details, load_links
WITH changes AS (
    SELECT hub_product_hk AS product_key, load_date AS changed_at,
           lag(unit_price) OVER (PARTITION BY hub_product_hk ORDER BY load_date) AS old_price, unit_price AS new_price
    FROM sat_product_details
    QUALIFY old_price <> new_price
), met AS (
    SELECT c.*, if(status = 'pending', quantity, NULL) AS waiting_units
    FROM changes c
    LEFT JOIN (SELECT DISTINCT hub_product_hk, hub_order_hk FROM load_links) l ON l.hub_product_hk = c.product_key
    ASOF LEFT JOIN sat_order_details v ON l.hub_order_hk = v.hub_order_hk AND c.changed_at >= v.load_date
)
SELECT product_key, changed_at, old_price, new_price, count(waiting_units) AS pending_orders,
       coalesce(sum(waiting_units), 0)::BIGINT AS pending_units,
       (pending_units * (new_price - old_price))::DECIMAL(28, 2) AS price_effect
FROM met
GROUP BY product_key, changed_at, old_price, new_price
