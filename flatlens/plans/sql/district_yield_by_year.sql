WITH years AS (
    SELECT
        okrug, district, listing_year,
        count(price_rub) AS sale_listings,
        count(monthly_rent_rub) AS rental_listings,
        median(monthly_rent_rub) * 12 / median(price_rub) * 100 AS rental_yield_pct
    FROM all_listings
    WHERE okrug IS NOT NULL AND district IS NOT NULL
    GROUP BY okrug, district, listing_year
    HAVING sale_listings > 0 AND rental_listings > 0
)
SELECT
    this.*,
    earlier.rental_yield_pct AS previous_yield_pct,
    rank() OVER (PARTITION BY this.listing_year ORDER BY this.rental_yield_pct DESC) AS rank
FROM years AS this LEFT JOIN years AS earlier
    ON earlier.okrug = this.okrug AND earlier.district = this.district AND earlier.listing_year = this.listing_year - 1
