-- uses: timed_rows
SELECT DISTINCT ON (order_id) * EXCLUDE order_item_id
FROM (
    SELECT order_item_id, order_id, order_customer_id AS customer_id, order_status, order_region,
        order_state, order_country, order_city, market, order_date_read AS order_datetime,
        shipping_date_read AS ship_datetime, days_for_shipment_scheduled AS days_ship_scheduled,
        days_for_shipping_real AS days_ship_real, late_delivery_risk, delivery_status, shipping_mode,
        order_profit_per_order AS order_profit, sales_per_customer, benefit_per_order
    FROM timed_rows
    WHERE order_id IS NOT NULL
)
ORDER BY order_item_id ASC NULLS LAST, COLUMNS(*) DESC NULLS LAST
