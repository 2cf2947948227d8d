WITH months AS (
    SELECT
        date_trunc('month', date_posted)::DATE AS year_month, okrug, district,
        median(price_per_sqm) FILTER (market_type = 'Secondary Market') AS secondary_price_per_sqm,
        median(price_per_sqm) FILTER (market_type = 'New Builds') AS newbuild_price_per_sqm,
        median(rent_per_sqm) AS rental_price_per_sqm_monthly,
        count(*) FILTER (market_type = 'Secondary Market') AS n_listings_secondary,
        count(*) FILTER (market_type = 'New Builds') AS n_listings_newbuild,
        count(rent_per_sqm) AS n_listings_rental
    FROM all_listings
    WHERE okrug IS NOT NULL AND district IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    (this.secondary_price_per_sqm - earlier.secondary_price_per_sqm) / earlier.secondary_price_per_sqm * 100
        AS secondary_mom_change_pct,
    (this.newbuild_price_per_sqm - earlier.newbuild_price_per_sqm) / earlier.newbuild_price_per_sqm * 100
        AS newbuild_mom_change_pct
FROM months AS this LEFT JOIN months AS earlier
    ON earlier.okrug = this.okrug AND earlier.district = this.district
    AND earlier.year_month = this.year_month - INTERVAL 1 MONTH
