WITH judged AS (
    SELECT
        dataset,
        copies,
        CASE
            WHEN (regexp_full_match(date_posted, '\d{4}-\d\d-\d\d') AND try_cast(date_posted AS DATE) >= DATE '0001-01-01')
                IS NOT TRUE THEN 2
            WHEN (price > 0 AND unit_price > 0 AND total_area > 0 AND floor > 0 AND total_floors > 0 AND rooms >= 0)
                IS NOT TRUE THEN 3
            WHEN floor > total_floors THEN 4
            WHEN price NOT BETWEEN low_rub AND high_rub THEN 5
            ELSE 6
        END AS reached
    FROM listing_versions LEFT JOIN price_trim_bounds USING (dataset)
),
totals AS (
    SELECT
        dataset,
        [
            sum(copies - 1), count(*) FILTER (reached = 2), count(*) FILTER (reached = 3),
            count(*) FILTER (reached = 4), count(*) FILTER (reached = 5), count(*) FILTER (reached = 6)
        ] AS counts
    FROM judged
    GROUP BY dataset
)
SELECT
    dataset,
    unnest(range(1, 7)) AS step,
    unnest(['duplicate', 'bad_date', 'invalid_value', 'floor_above_top', 'price_outlier', 'kept']) AS outcome,
    unnest(counts)::BIGINT AS "rows"
FROM totals
