WITH levels AS (
    SELECT
        market_type, okrug, district,
        date_trunc('month', year_month)::DATE AS index_month,
        avg(level) AS index_price_per_sqm
    FROM (
        SELECT *, 'Secondary Market' AS market_type, secondary_price_per_sqm AS level FROM district_monthly_clean
        UNION ALL
        SELECT *, 'New Builds', newbuild_price_per_sqm FROM district_monthly_clean
    )
    WHERE level > 0
    GROUP BY ALL
)
SELECT
    id, sale.market_type, date_posted, sale.okrug, sale.district, price_per_sqm, index_month, index_price_per_sqm,
    price_per_sqm / index_price_per_sqm AS price_to_index
FROM sales_clean AS sale ASOF LEFT JOIN levels
    ON sale.market_type = levels.market_type AND sale.okrug = levels.okrug AND sale.district = levels.district
    AND sale.date_posted >= levels.index_month
