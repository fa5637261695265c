-- Each order's last change, unless that is a delete.
SELECT order_id, change_id, changed_at, customer_id, product_id, quantity, unit_price, total_amount, order_date, status
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND change_kind <> 'delete'
