-- NaN is found by its text: DuckDB may skip isnan() on the word of Parquet statistics, which leave NaN out.
SELECT * REPLACE (
    if(secondary_price_per_sqm::VARCHAR LIKE '%nan', NULL, secondary_price_per_sqm) AS secondary_price_per_sqm,
    if(newbuild_price_per_sqm::VARCHAR LIKE '%nan', NULL, newbuild_price_per_sqm) AS newbuild_price_per_sqm,
    if(rental_price_per_sqm_monthly::VARCHAR LIKE '%nan', NULL, rental_price_per_sqm_monthly) AS rental_price_per_sqm_monthly,
    if(cbr_key_rate_pct::VARCHAR LIKE '%nan', NULL, cbr_key_rate_pct) AS cbr_key_rate_pct,
    if(avg_mortgage_rate_pct::VARCHAR LIKE '%nan', NULL, avg_mortgage_rate_pct) AS avg_mortgage_rate_pct,
    if(secondary_mom_change_pct::VARCHAR LIKE '%nan', NULL, secondary_mom_change_pct) AS secondary_mom_change_pct,
    if(newbuild_mom_change_pct::VARCHAR LIKE '%nan', NULL, newbuild_mom_change_pct) AS newbuild_mom_change_pct
)
FROM district_prices_monthly
