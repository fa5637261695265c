-- Consecutive runs of equal value in each attribute of each customer.
-- uses: sat_customer_details, load_hubs
WITH cells AS (
    SELECT business_key AS customer_id, v.load_date,
           unnest(['full_name', 'email', 'phone', 'country', 'tier']) AS attribute,
           unnest([full_name, email, phone, country, tier]) AS content
    FROM sat_customer_details v JOIN load_hubs ON entity = 'customer' AND hub_hk = hub_customer_hk
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, attribute ORDER BY load_date)
            - row_number() OVER (PARTITION BY customer_id, attribute, content ORDER BY load_date) AS run
    FROM cells
), runs AS (
    SELECT customer_id, attribute, content, min(load_date) AS since
    FROM numbered GROUP BY customer_id, attribute, content, run
)
SELECT b.customer_id, b.since AS changed_at, b.attribute, a.content AS old_value, b.content AS new_value,
       a.since AS old_since
FROM runs b ASOF JOIN runs a ON a.customer_id = b.customer_id AND a.attribute = b.attribute AND b.since > a.since
