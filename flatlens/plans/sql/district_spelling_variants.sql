WITH spellings AS (
    SELECT okrug, district, count(*) AS listings_count
    FROM (
        SELECT okrug, district FROM secondary_market
        UNION ALL SELECT okrug, district FROM rentals
        UNION ALL SELECT okrug, district FROM new_builds
    )
    WHERE okrug IS NOT NULL AND district IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_value(district) OVER alike AS usual_spelling, first_value(listings_count) OVER alike AS usual_listings
FROM spellings
WINDOW alike AS (
    PARTITION BY okrug, lower(trim(regexp_replace(district, '\s+', ' ', 'g')))
    ORDER BY listings_count DESC, district
)
QUALIFY district <> usual_spelling
