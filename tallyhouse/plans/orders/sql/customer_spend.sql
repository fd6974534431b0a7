-- uses: distinct_orders
SELECT *, sum(amount) OVER (PARTITION BY customer_name) AS total_spend FROM distinct_orders
