-- The live orders by their customer's first week and the weeks since.
-- uses: fact_orders_live
WITH placed AS (
    SELECT *, date_trunc('week', min(order_date) OVER (PARTITION BY customer_key))::DATE AS cohort_week
    FROM fact_orders_live
), sizes AS (
    SELECT cohort_week, count(DISTINCT customer_key) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_week, ((order_date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers, count(*) AS order_count,
       sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM placed JOIN sizes USING (cohort_week)
GROUP BY ALL
