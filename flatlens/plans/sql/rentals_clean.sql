SELECT
    *,
    year(date_posted) AS listing_year,
    month(date_posted) AS listing_month,
    quarter(date_posted) AS listing_quarter,
    monthly_rent_rub / 1000 AS monthly_rent_thousand,
    CASE WHEN building_year > listing_year THEN 0 ELSE listing_year - building_year END AS building_age,
    floor = 1 AS is_first_floor,
    floor = total_floors AS is_last_floor,
    floor / total_floors AS floor_ratio,
    furnished::BIGINT AS furnished_int,
    pets_allowed::BIGINT AS pets_allowed_int,
    CASE furnished WHEN true THEN 'Yes' WHEN false THEN 'No' END AS furnished_status,
    CASE pets_allowed WHEN true THEN 'Yes' WHEN false THEN 'No' END AS pets_allowed_status,
    CASE
        WHEN to_center_km BETWEEN 0 AND 5 THEN '0-5 km'
        WHEN to_center_km BETWEEN 5 AND 10 THEN '5-10 km'
        WHEN to_center_km BETWEEN 10 AND 15 THEN '10-15 km'
        WHEN to_center_km BETWEEN 15 AND 25 THEN '15-25 km'
        WHEN to_center_km BETWEEN 25 AND 100 THEN '25+ km'
    END AS distance_to_center_group,
    CASE rooms WHEN 0 THEN 'Studio' WHEN 1 THEN '1 room' ELSE rooms || ' rooms' END AS rooms_group,
    CASE
        WHEN monthly_rent_thousand <= 30 THEN '<30k RUB'
        WHEN monthly_rent_thousand <= 50 THEN '30-50k RUB'
        WHEN monthly_rent_thousand <= 70 THEN '50-70k RUB'
        WHEN monthly_rent_thousand <= 100 THEN '70-100k RUB'
        WHEN monthly_rent_thousand <= 150 THEN '100-150k RUB'
        WHEN monthly_rent_thousand <= 10000 THEN '150k+ RUB'
    END AS rent_price_group
FROM trimmed_rentals
