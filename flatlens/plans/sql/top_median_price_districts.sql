SELECT
    row_number() OVER (ORDER BY median_sale_price_per_sqm DESC, okrug, district) AS rank,
    okrug, district, sale_listings, median_sale_price_per_sqm, rental_yield_pct
FROM district_summary
WHERE sale_listings > 0
QUALIFY rank <= 15
