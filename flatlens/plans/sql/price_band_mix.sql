SELECT
    market, listing_year, price_group,
    count(*) AS listings_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY market, listing_year) AS share_pct
FROM (
    SELECT market_type AS market, listing_year, sale_price_group AS price_group FROM sales_clean
    UNION ALL
    SELECT 'Rentals', listing_year, rent_price_group FROM rentals_clean
)
WHERE price_group IS NOT NULL
GROUP BY market, listing_year, price_group
