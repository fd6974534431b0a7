-- uses: lenient_values
SELECT DISTINCT * FROM lenient_values WHERE COLUMNS('customer_name|order_date|amount') IS NOT NULL
