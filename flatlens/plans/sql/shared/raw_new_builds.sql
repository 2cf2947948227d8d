-- NaN is found by its text: DuckDB may skip isnan() on the word of Parquet statistics, which leave NaN out.
SELECT * REPLACE (
    if(lat::VARCHAR LIKE '%nan', NULL, lat) AS lat,
    if(lon::VARCHAR LIKE '%nan', NULL, lon) AS lon,
    if(total_area::VARCHAR LIKE '%nan', NULL, total_area) AS total_area,
    if(to_center_km::VARCHAR LIKE '%nan', NULL, to_center_km) AS to_center_km,
    if(mortgage_rate_at_listing::VARCHAR LIKE '%nan', NULL, mortgage_rate_at_listing) AS mortgage_rate_at_listing
)
FROM new_builds
