WITH placed AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM shop_orders SEMI JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL
), sizes AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month, count(DISTINCT customer_id) AS cohort_size
    FROM placed
    GROUP BY ALL
), active AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month,
        date_diff('month', first_date, order_date)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers
    FROM placed
    GROUP BY ALL
)
SELECT *, round(100000 * active_customers // cohort_size * 0.001, 2)::DECIMAL(5,2) AS retention_percent
FROM active JOIN sizes USING (cohort_month)
