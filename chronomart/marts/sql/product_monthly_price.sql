-- The product versions cut into months.
-- uses: sat_product_details
WITH periods AS (
    SELECT *, least(load_end_date, TIMESTAMP '2024-04-08') AS ends_at,
           unnest(range(date_trunc('month', load_date), ends_at, INTERVAL 1 MONTH)) AS month_start
    FROM sat_product_details WHERE load_date < '2024-04-08'
), weighted AS (
    SELECT *, epoch_us(least(ends_at, month_start + INTERVAL 1 MONTH))
            - epoch_us(greatest(load_date, month_start)) AS micros
    FROM periods
)
SELECT hub_product_hk AS product_key, currency, month_start::DATE AS month_start,
       arg_min(unit_price, load_date) AS opening_price, arg_max(unit_price, load_date) AS closing_price,
       min(unit_price) AS min_price, max(unit_price) AS max_price,
       sum(unit_price::DOUBLE * micros) / sum(micros) AS avg_price
FROM weighted
GROUP BY ALL
