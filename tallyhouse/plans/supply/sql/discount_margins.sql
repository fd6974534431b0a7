-- uses: product_table, order_item_table
SELECT * EXCLUDE base,
    round((profit * 1000000000)::HUGEINT // nullif((base * 10000)::HUGEINT, 0) * 0.001, 2)
        AS margin_percent
FROM (
    SELECT category_name, floor(order_item_discount_rate * 20)::BIGINT * 5 AS discount_from,
        count(*) AS lines, sum(order_item_discount) AS discounts, sum(order_item_total) AS revenue,
        round(sum(order_item_total::DECIMAL(24,4) * order_item_profit_ratio), 4) AS profit,
        sum(order_item_total) FILTER (order_item_profit_ratio IS NOT NULL) AS base
    FROM order_item_table JOIN product_table USING (product_card_id)
    GROUP BY ALL
)
