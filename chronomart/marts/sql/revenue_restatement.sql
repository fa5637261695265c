-- Each month's uncancelled orders in every extract since the month first appeared.
WITH dated AS (
    SELECT DISTINCT *, date_trunc('month', order_date)::DATE AS order_month FROM src_orders
), grid AS (
    SELECT order_month, extracted_at
    FROM (SELECT order_month, min(extracted_at) AS first_at FROM dated GROUP BY ALL)
    JOIN (SELECT DISTINCT extracted_at FROM dated) ON extracted_at >= first_at
), stated AS (
    SELECT order_month, extracted_at, count(order_id) AS order_count,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM grid LEFT JOIN (SELECT * FROM dated WHERE status <> 'cancelled') USING (order_month, extracted_at)
    GROUP BY ALL
)
SELECT *, (revenue - lag(revenue, 1, 0) OVER (PARTITION BY order_month ORDER BY extracted_at))::DECIMAL(28, 2)
              AS revenue_change
FROM stated
