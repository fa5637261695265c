-- The orders whose deadline passed before they were settled.
SELECT order_id, min(changed_at) FILTER (change_kind = 'insert') AS placed_at, placed_at + INTERVAL 120 HOUR AS due_at,
       min(changed_at) FILTER (change_kind = 'delete' OR status IN ('shipped', 'delivered', 'cancelled')) AS settled_at
FROM order_changes
GROUP BY order_id
HAVING due_at < (SELECT max(changed_at) FROM order_changes) AND coalesce(settled_at > due_at, true)
