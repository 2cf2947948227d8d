SELECT
    *,
    (
        regexp_full_match(date_posted, '\d{4}-\d\d-\d\d') AND try_cast(date_posted AS DATE) >= DATE '0001-01-01'
        AND monthly_rent_rub > 0 AND rent_per_sqm > 0 AND total_area > 0 AND floor > 0 AND total_floors > 0 AND rooms >= 0
        AND floor <= total_floors
    ) IS TRUE AS is_valid
FROM raw_updates
