SELECT
    market_type, okrug, listing_year, rooms,
    count(*) AS listings_count,
    avg(price_rub) AS avg_price_rub,
    median(price_rub) AS median_price_rub,
    avg(price_per_sqm) AS avg_price_per_sqm,
    median(price_per_sqm) AS median_price_per_sqm
FROM sales_clean
GROUP BY CUBE (market_type, okrug, listing_year, rooms)
HAVING listings_count > 0 AND (grouping(okrug) = 1 OR okrug IS NOT NULL)
