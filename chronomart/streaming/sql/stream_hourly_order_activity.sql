-- The distinct changes that arrived within a day, by hour.
SELECT date_trunc('hour', changed_at) AS window_start, change_kind, status, count(*) AS change_count,
       sum(total_amount)::DECIMAL(28, 2) AS amount
FROM (SELECT DISTINCT * FROM order_changes)
WHERE received_at <= changed_at + INTERVAL 24 HOUR
GROUP BY ALL
