WITH indexed AS (
    SELECT okrug, district, year, month, make_date(year, month, 1) AS first_day, count(*) AS versions
    FROM district_monthly_clean
    GROUP BY ALL
),
sold AS (
    SELECT okrug, district, listing_year AS year, listing_month AS month, count(*) AS sales
    FROM sales_clean
    GROUP BY ALL
)
SELECT
    okrug, district,
    min(first_day) AS first_month,
    max(first_day) AS last_month,
    date_diff('month', first_month, last_month) + 1 - count(versions) AS missing_months,
    count(*) FILTER (versions > 1) AS revised_months,
    coalesce(sum(sales), 0)::BIGINT AS sale_listings,
    coalesce(sum(sales) FILTER (versions IS NULL), 0)::BIGINT AS uncovered_listings
FROM indexed FULL JOIN sold USING (okrug, district, year, month)
WHERE okrug IS NOT NULL AND district IS NOT NULL
GROUP BY okrug, district
