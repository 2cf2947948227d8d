WITH cells AS (
    SELECT task, split, feature, text
    FROM (SELECT task, split, COLUMNS([
        'market_type', 'okrug', 'district', 'metro_station', 'metro_line', 'distance_to_center_group'
    ])::VARCHAR FROM split_listings WHERE task = 'price')
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (task, split))))
    UNION ALL
    SELECT task, split, feature, text
    FROM (SELECT task, split, COLUMNS([
        'okrug', 'district', 'building_type', 'renovation', 'metro_station', 'metro_line', 'distance_to_center_group'
    ])::VARCHAR FROM split_listings WHERE task = 'rent')
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (task, split))))
),
counts AS (
    SELECT
        task, feature, coalesce(text, 'unknown') AS category,
        count(*) FILTER (split = 'train') AS train_rows,
        count(*) FILTER (split = 'holdout') AS holdout_rows
    FROM cells
    GROUP BY ALL
)
SELECT
    task, feature, category,
    CASE WHEN train_rows > 0 THEN row_number() OVER (PARTITION BY task, feature, train_rows > 0 ORDER BY category) - 1 END
        AS slot,
    train_rows, holdout_rows
FROM counts
