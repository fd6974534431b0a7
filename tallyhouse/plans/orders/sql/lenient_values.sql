-- uses: order_values
SELECT order_id, replace(customer_name_titled, ' ', '_') AS customer_name, order_date,
    product_category_titled AS product_category, amount, note
FROM order_values
