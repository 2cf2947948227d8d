WITH payments AS (
    SELECT
        okrug, district, listing_year, monthly_rent_rub,
        mortgage_rate_at_listing / 1200 AS rate,
        0.8::DOUBLE * price_rub * CASE WHEN rate = 0 THEN 1 / 240 WHEN rate > 0 THEN rate / (1 - pow(1 + rate, -240)) END
            AS payment
    FROM all_listings
)
SELECT
    okrug, district, listing_year,
    count(payment) AS sale_listings,
    median(payment) AS median_payment_rub,
    count(monthly_rent_rub) AS rental_listings,
    median(monthly_rent_rub) AS median_monthly_rent_rub,
    median_monthly_rent_rub / median_payment_rub * 100 AS cover_pct
FROM payments
WHERE okrug IS NOT NULL AND district IS NOT NULL
GROUP BY okrug, district, listing_year
HAVING sale_listings > 0 AND rental_listings > 0
