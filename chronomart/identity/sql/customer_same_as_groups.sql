-- Everyone that each customer can reach through shared emails and phones.
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM src_customers WHERE contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM src_customers WHERE length(digits) >= 7
), reachable AS (
    SELECT customer_id, customer_id AS other_id FROM src_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN contacts a ON a.customer_id = r.other_id JOIN contacts b USING (contact)
)
SELECT customer_id, min(other_id) AS master_customer_id, count(*) AS group_size FROM reachable GROUP BY ALL
