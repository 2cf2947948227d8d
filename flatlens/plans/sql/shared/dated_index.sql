SELECT * REPLACE (try_cast(year_month AS DATE) AS year_month)
FROM raw_index
WHERE regexp_full_match(year_month, '\d{4}-\d\d-\d\d') AND try_cast(year_month AS DATE) >= DATE '0001-01-01'
