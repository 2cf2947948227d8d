SELECT
    okrug, district, sale_listings, rental_listings, median_sale_price_rub, median_monthly_rent_rub, rental_yield_pct,
    investment_score
FROM district_summary
