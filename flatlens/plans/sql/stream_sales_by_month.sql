SELECT year_month, market_type, listings_count, avg_price_rub, avg_price_per_sqm, avg_area, avg_mortgage_rate
FROM sales_by_month
