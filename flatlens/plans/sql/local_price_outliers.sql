SELECT
    CASE market_type WHEN 'Secondary Market' THEN 'secondary_market' WHEN 'New Builds' THEN 'new_builds' ELSE 'rentals' END
        AS dataset,
    id, okrug, district, listing_year,
    coalesce(price_rub, monthly_rent_rub) AS amount_rub,
    coalesce(price_per_sqm, rent_per_sqm) AS per_sqm,
    median(per_sqm) OVER (PARTITION BY market_type, okrug, district, listing_year) AS district_per_sqm,
    per_sqm / district_per_sqm AS times_median
FROM all_listings
WHERE okrug IS NOT NULL AND district IS NOT NULL
QUALIFY times_median > 2 OR times_median < 0.5
