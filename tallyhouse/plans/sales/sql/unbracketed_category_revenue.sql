-- uses: category_revenue
SELECT category, revenue_as_written AS total_revenue FROM category_revenue
