WITH cells AS (
    SELECT task, split, feature, cell
    FROM (SELECT task, split, COLUMNS([
        'total_area', 'rooms', 'floor', 'total_floors', 'is_first_floor', 'is_last_floor', 'floor_ratio',
        'metro_distance_min', 'to_center_km', 'mortgage_rate_at_listing', 'listing_year', 'listing_month',
        'listing_quarter', 'lat', 'lon'
    ])::DOUBLE FROM split_listings WHERE task = 'price' AND split = 'train')
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (task, split))))
    UNION ALL
    SELECT task, split, feature, cell
    FROM (SELECT task, split, COLUMNS([
        'total_area', 'rooms', 'floor', 'total_floors', 'is_first_floor', 'is_last_floor', 'floor_ratio',
        'building_year', 'building_age', 'furnished', 'furnished_int', 'pets_allowed', 'pets_allowed_int',
        'deposit_months', 'metro_distance_min', 'to_center_km', 'listing_year', 'listing_month', 'listing_quarter',
        'lat', 'lon'
    ])::DOUBLE FROM split_listings WHERE task = 'rent' AND split = 'train')
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (task, split))))
),
fills AS (SELECT task, feature, coalesce(median(cell), 0) AS fill_value FROM cells GROUP BY ALL)
SELECT
    task, feature,
    count(*) - count(cell) AS missing_count,
    fill_value,
    avg(coalesce(cell, fill_value)) AS mean,
    if(min(cell) < max(cell), stddev_pop(coalesce(cell, fill_value)), 1) AS scale
FROM cells JOIN fills USING (task, feature)
GROUP BY task, feature, fill_value
