SELECT
    developer, complex_class,
    count(*) AS listings_count,
    count(DISTINCT complex_id) AS complexes,
    median(price_rub) AS median_price_rub,
    median(price_per_sqm) AS median_price_per_sqm,
    avg(total_area) AS avg_area,
    100 * avg(subsidized_mortgage_int) AS subsidized_pct
FROM new_builds_clean
WHERE developer IS NOT NULL AND complex_class IS NOT NULL
GROUP BY ALL
