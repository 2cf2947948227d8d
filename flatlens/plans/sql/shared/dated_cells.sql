-- The raw cells with unreadable dates as null.
SELECT
    dataset,
    "column",
    CASE WHEN "column" IN ('date_posted', 'year_month') THEN 'date' ELSE data_type END AS value_type,
    CASE
        WHEN value_type <> 'date' THEN text
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) >= DATE '0001-01-01' THEN text
    END AS cell
FROM raw_cells
