-- uses: extract_cells
WITH accepted AS (
    SELECT map_from_entries(list((column_name, value))) AS v
    FROM extract_cells
    GROUP BY line
    HAVING NOT bool_or(refused)
)
SELECT
    v['type'] AS type,
    v['days_for_shipping_real']::INT AS days_for_shipping_real,
    v['days_for_shipment_scheduled']::INT AS days_for_shipment_scheduled,
    v['benefit_per_order']::DECIMAL(18,4) AS benefit_per_order,
    v['sales_per_customer']::DECIMAL(18,4) AS sales_per_customer,
    v['delivery_status'] AS delivery_status,
    v['late_delivery_risk']::INT AS late_delivery_risk,
    v['category_id']::INT AS category_id,
    v['category_name'] AS category_name,
    v['customer_city'] AS customer_city,
    v['customer_country'] AS customer_country,
    v['customer_email'] AS customer_email,
    v['customer_fname'] AS customer_fname,
    v['customer_id']::BIGINT AS customer_id,
    v['customer_lname'] AS customer_lname,
    v['customer_password'] AS customer_password,
    v['customer_segment'] AS customer_segment,
    v['customer_state'] AS customer_state,
    v['customer_street'] AS customer_street,
    v['customer_zipcode'] AS customer_zipcode,
    v['department_id']::INT AS department_id,
    v['department_name'] AS department_name,
    v['latitude']::DECIMAL(10,6) AS latitude,
    v['longitude']::DECIMAL(10,6) AS longitude,
    v['market'] AS market,
    v['order_city'] AS order_city,
    v['order_country'] AS order_country,
    v['order_customer_id']::BIGINT AS order_customer_id,
    v['order_date'] AS order_date,
    v['order_id']::BIGINT AS order_id,
    v['order_item_cardprod_id']::BIGINT AS order_item_cardprod_id,
    v['order_item_discount']::DECIMAL(18,4) AS order_item_discount,
    v['order_item_discount_rate']::DECIMAL(18,6) AS order_item_discount_rate,
    v['order_item_id']::BIGINT AS order_item_id,
    v['order_item_product_price']::DECIMAL(18,4) AS order_item_product_price,
    v['order_item_profit_ratio']::DECIMAL(18,6) AS order_item_profit_ratio,
    v['order_item_quantity']::INT AS order_item_quantity,
    v['sales']::DECIMAL(18,4) AS sales,
    v['order_item_total']::DECIMAL(18,4) AS order_item_total,
    v['order_profit_per_order']::DECIMAL(18,4) AS order_profit_per_order,
    v['order_region'] AS order_region,
    v['order_state'] AS order_state,
    v['order_status'] AS order_status,
    v['product_card_id']::BIGINT AS product_card_id,
    v['product_category_id']::INT AS product_category_id,
    v['product_description'] AS product_description,
    v['product_image'] AS product_image,
    v['product_name'] AS product_name,
    v['product_price']::DECIMAL(18,4) AS product_price,
    v['product_status']::INT AS product_status,
    v['shipping_date'] AS shipping_date,
    v['shipping_mode'] AS shipping_mode
FROM accepted
