WITH arrivals AS (
    SELECT
        *,
        year(date_posted::DATE) AS listing_year,
        month(date_posted::DATE) AS listing_month,
        quarter(date_posted::DATE) AS listing_quarter,
        if(building_year > listing_year, 0, listing_year - building_year) AS building_age,
        floor = 1 AS is_first_floor,
        floor = total_floors AS is_last_floor,
        floor / total_floors AS floor_ratio,
        furnished::BIGINT AS furnished_int,
        pets_allowed::BIGINT AS pets_allowed_int,
        CASE
            WHEN to_center_km < 0 THEN NULL WHEN to_center_km <= 5 THEN '0-5 km' WHEN to_center_km <= 10 THEN '5-10 km'
            WHEN to_center_km <= 15 THEN '10-15 km' WHEN to_center_km <= 25 THEN '15-25 km'
            WHEN to_center_km <= 100 THEN '25+ km'
        END AS distance_to_center_group
    FROM (SELECT DISTINCT * FROM judged_updates WHERE change_type = 'upsert' AND is_valid)
),
sides AS (
    SELECT false AS is_new, * EXCLUDE (date_posted) FROM split_listings WHERE task = 'rent' AND split = 'train'
    UNION ALL BY NAME
    SELECT true AS is_new, * EXCLUDE (date_posted) FROM arrivals
),
numbers AS (
    SELECT is_new, feature, cell
    FROM (SELECT is_new, COLUMNS([
        'total_area', 'rooms', 'floor', 'total_floors', 'is_first_floor', 'is_last_floor', 'floor_ratio',
        'building_year', 'building_age', 'furnished', 'furnished_int', 'pets_allowed', 'pets_allowed_int',
        'deposit_months', 'metro_distance_min', 'to_center_km', 'listing_year', 'listing_month', 'listing_quarter',
        'lat', 'lon'
    ])::DOUBLE FROM sides)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (is_new))))
),
trained AS (
    SELECT feature, list(cell ORDER BY cell) AS cells, count(*) - 1 AS last
    FROM numbers
    WHERE NOT is_new AND cell IS NOT NULL
    GROUP BY feature
),
deciles AS (
    SELECT feature, [
        cells[last * tenth // 10 + 1]
            + (cells[(last * tenth + 9) // 10 + 1] - cells[last * tenth // 10 + 1]) * (last * tenth % 10 / 10)
        FOR tenth IN range(1, 10)
    ] AS edges
    FROM trained
),
grouped AS (
    SELECT is_new, feature, if(cell IS NULL, NULL, len([edge FOR edge IN edges IF edge < cell]))::VARCHAR AS category
    FROM numbers LEFT JOIN deciles USING (feature)
    UNION ALL
    SELECT is_new, feature, coalesce(cell, 'unknown')
    FROM sides UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        okrug, district, building_type, renovation, metro_station, metro_line, distance_to_center_group
    ))
),
shares AS (
    SELECT
        feature,
        count(*) FILTER (WHERE NOT is_new) AS trained_rows,
        count(*) FILTER (WHERE is_new) AS arrived_rows,
        (trained_rows + 0.5) / sum(trained_rows + 0.5) OVER (PARTITION BY feature) AS old_share,
        (arrived_rows + 0.5) / sum(arrived_rows + 0.5) OVER (PARTITION BY feature) AS new_share
    FROM grouped
    GROUP BY feature, category
)
SELECT
    feature,
    sum(trained_rows)::BIGINT AS train_rows,
    sum(arrived_rows)::BIGINT AS new_rows,
    sum(if(trained_rows = 0, arrived_rows, 0)) / nullif(new_rows, 0) * 100 AS unseen_pct,
    if(least(train_rows, new_rows) > 0, sum((new_share - old_share) * ln(new_share / old_share)), NULL) AS stability_index,
    stability_index > 0.25 AS has_drifted
FROM shares
GROUP BY feature
