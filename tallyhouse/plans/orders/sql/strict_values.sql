-- uses: order_values
SELECT nullif(replace(order_id_stripped_titled, ' ', '_'), 'Nan') AS order_id,
    nullif(replace(customer_name_stripped_titled, ' ', '_'), 'Nan') AS customer_name, order_date,
    nullif(product_category_stripped_titled, 'Nan') AS product_category, amount,
    nullif(note, 'Nan') AS note
FROM order_values
