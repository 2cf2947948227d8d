SELECT
    okrug, district, listing_year,
    count(*) FILTER (market_type = 'Secondary Market') AS secondary_listings,
    count(*) FILTER (market_type = 'New Builds') AS new_build_listings,
    median(price_per_sqm) FILTER (market_type = 'Secondary Market') AS secondary_price_per_sqm,
    median(price_per_sqm) FILTER (market_type = 'New Builds') AS new_build_price_per_sqm,
    (new_build_price_per_sqm - secondary_price_per_sqm) / secondary_price_per_sqm * 100 AS premium_pct
FROM sales_clean
WHERE okrug IS NOT NULL AND district IS NOT NULL
GROUP BY okrug, district, listing_year
HAVING secondary_listings > 0 AND new_build_listings > 0
