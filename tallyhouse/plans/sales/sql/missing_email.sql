SELECT customer_id, customer_name FROM shop_customers WHERE regexp_full_match(coalesce(email, ''), ' *')
