-- Every cell of the five raw sources as text, with its column's name and type.
SELECT 'secondary_market' AS dataset, name AS "column", cell.data_type, cell.text
FROM (
    UNPIVOT (SELECT {data_type: lower(typeof(COLUMNS(*))), text: COLUMNS(*)::VARCHAR} FROM raw_resales)
    ON COLUMNS(*) INTO NAME name VALUE cell
)
UNION ALL
SELECT 'rentals' AS dataset, name AS "column", cell.data_type, cell.text
FROM (
    UNPIVOT (SELECT {data_type: lower(typeof(COLUMNS(*))), text: COLUMNS(*)::VARCHAR} FROM raw_rentals)
    ON COLUMNS(*) INTO NAME name VALUE cell
)
UNION ALL
SELECT 'new_builds' AS dataset, name AS "column", cell.data_type, cell.text
FROM (
    UNPIVOT (SELECT {data_type: lower(typeof(COLUMNS(*))), text: COLUMNS(*)::VARCHAR} FROM raw_new_builds)
    ON COLUMNS(*) INTO NAME name VALUE cell
)
UNION ALL
SELECT 'metro_stations' AS dataset, name AS "column", cell.data_type, cell.text
FROM (
    UNPIVOT (SELECT {data_type: lower(typeof(COLUMNS(*))), text: COLUMNS(*)::VARCHAR} FROM raw_stations)
    ON COLUMNS(*) INTO NAME name VALUE cell
)
UNION ALL
SELECT 'district_prices_monthly' AS dataset, name AS "column", cell.data_type, cell.text
FROM (
    UNPIVOT (SELECT {data_type: lower(typeof(COLUMNS(*))), text: COLUMNS(*)::VARCHAR} FROM raw_index)
    ON COLUMNS(*) INTO NAME name VALUE cell
)
