SELECT
    *,
    year(date_posted) AS listing_year,
    month(date_posted) AS listing_month,
    quarter(date_posted) AS listing_quarter,
    price_rub / 1000000 AS price_mln,
    floor = 1 AS is_first_floor,
    floor = total_floors AS is_last_floor,
    floor / total_floors AS floor_ratio,
    subsidized_mortgage::BIGINT AS subsidized_mortgage_int,
    CASE
        WHEN to_center_km BETWEEN 0 AND 5 THEN '0-5 km'
        WHEN to_center_km BETWEEN 5 AND 10 THEN '5-10 km'
        WHEN to_center_km BETWEEN 10 AND 15 THEN '10-15 km'
        WHEN to_center_km BETWEEN 15 AND 25 THEN '15-25 km'
        WHEN to_center_km BETWEEN 25 AND 100 THEN '25+ km'
    END AS distance_to_center_group,
    CASE rooms WHEN 0 THEN 'Studio' WHEN 1 THEN '1 room' ELSE rooms || ' rooms' END AS rooms_group,
    CASE
        WHEN price_mln <= 7 THEN '<7 mln RUB'
        WHEN price_mln <= 10 THEN '7-10 mln RUB'
        WHEN price_mln <= 15 THEN '10-15 mln RUB'
        WHEN price_mln <= 25 THEN '15-25 mln RUB'
        WHEN price_mln <= 50 THEN '25-50 mln RUB'
        WHEN price_mln <= 10000 THEN '50+ mln RUB'
    END AS sale_price_group,
    'New Builds' AS market_type
FROM trimmed_new_builds
