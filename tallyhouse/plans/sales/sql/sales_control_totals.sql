-- uses: order_product_value, category_share, customer_order_count, missing_email, high_value_orders
-- uses: monthly_revenue, product_rank, repeat_customers, top_products, category_revenue
WITH totals(output, row_count, control_total) AS (
    SELECT 'products', count(*), sum(unit_price)::TEXT FROM shop_products
    UNION ALL
    SELECT 'customers', count(*), NULL FROM shop_customers
    UNION ALL
    SELECT 'orders', count(*), NULL FROM shop_orders
    UNION ALL
    SELECT 'order_items', count(*), sum(quantity)::TEXT FROM shop_order_items
    UNION ALL
    SELECT 'sales_order_product_value', count(*), sum(avg_product_value)::TEXT FROM order_product_value
    UNION ALL
    SELECT 'sales_category_share', count(*), sum(category_share_of_revenue)::TEXT FROM category_share
    UNION ALL
    SELECT 'sales_customer_order_count', count(*), sum(total_orders)::TEXT FROM customer_order_count
    UNION ALL
    SELECT 'sales_missing_email', count(*), NULL FROM missing_email
    UNION ALL
    SELECT 'sales_high_value_orders', count(*), sum(order_total)::TEXT FROM high_value_orders
    UNION ALL
    SELECT 'sales_monthly_revenue', count(*), sum(total_revenue)::TEXT FROM monthly_revenue
    UNION ALL
    SELECT 'sales_product_rank', count(*), sum(total_revenue)::TEXT FROM product_rank
    UNION ALL
    SELECT 'sales_repeat_customers', count(*), sum(order_count)::TEXT FROM repeat_customers
    UNION ALL
    SELECT 'sales_top_products', count(*), sum(total_revenue)::TEXT FROM top_products
    UNION ALL
    SELECT 'sales_category_revenue', count(*), sum(total_revenue)::TEXT FROM category_revenue
)
SELECT output, row_count, control_total::DECIMAL(38,6) AS control_total FROM totals
