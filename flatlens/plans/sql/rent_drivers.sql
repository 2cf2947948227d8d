SELECT
    dimension,
    value,
    count(*) AS listings_count,
    avg(monthly_rent_rub) AS avg_monthly_rent_rub,
    median(monthly_rent_rub) AS median_monthly_rent_rub
FROM rentals_clean UNPIVOT (value FOR dimension IN (rooms_group, renovation, furnished_status, pets_allowed_status))
GROUP BY ALL
