WITH counted AS (
    SELECT * REPLACE (try_cast(date_posted AS DATE) AS date_posted)
    FROM rental_updates_merge
    WHERE regexp_full_match(date_posted, '\d{4}-\d\d-\d\d') AND try_cast(date_posted AS DATE) >= DATE '0001-01-01'
        AND monthly_rent_rub > 0 AND rent_per_sqm > 0 AND total_area > 0 AND floor > 0 AND total_floors > 0 AND rooms >= 0
        AND floor <= total_floors
        AND monthly_rent_rub >= (SELECT quantile_cont(monthly_rent_rub, 0.01) FROM valid_rentals)
        AND monthly_rent_rub <= (SELECT quantile_cont(monthly_rent_rub, 0.99) FROM valid_rentals)
)
SELECT
    year(date_posted) AS listing_year,
    month(date_posted) AS listing_month,
    count(*) AS listings_count,
    avg(monthly_rent_rub) AS avg_monthly_rent_rub,
    median(monthly_rent_rub) AS median_monthly_rent_rub,
    avg(monthly_rent_rub / 1000) AS avg_monthly_rent_thousand,
    median(monthly_rent_rub / 1000) AS median_monthly_rent_thousand,
    avg(rent_per_sqm) AS avg_rent_per_sqm,
    median(rent_per_sqm) AS median_rent_per_sqm,
    avg(total_area) AS avg_area,
    strftime(date_posted, '%Y-%m') AS year_month
FROM counted
GROUP BY ALL
