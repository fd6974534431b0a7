-- uses: customer_table, product_table, order_table, order_item_table
WITH cells AS (
    SELECT segment, category_name, count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_id) AS customers, coalesce(sum(order_item_total), 0) AS revenue,
        (revenue * 10000)::HUGEINT AS units
    FROM order_item_table
    JOIN order_table USING (order_id)
    JOIN product_table USING (product_card_id)
    JOIN customer_table USING (customer_id)
    GROUP BY segment, category_name
)
SELECT * EXCLUDE units,
    round(100000 * units // nullif(sum(units) OVER (PARTITION BY segment), 0) * 0.001, 2)
        AS segment_share,
    rank() OVER (PARTITION BY segment ORDER BY revenue DESC) AS category_rank
FROM cells
