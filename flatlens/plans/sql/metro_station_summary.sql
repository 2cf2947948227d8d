SELECT
    metro_station, metro_line,
    count(registered) > 0 AS in_register,
    min(year_opened) AS year_opened,
    count(price_rub) AS sale_listings,
    count(monthly_rent_rub) AS rental_listings,
    median(price_rub) AS median_sale_price_rub,
    median(monthly_rent_rub) AS median_monthly_rent_rub,
    median_monthly_rent_rub * 12 / median_sale_price_rub * 100 AS rental_yield_pct
FROM (
    SELECT metro_station, metro_line, price_rub, monthly_rent_rub FROM all_listings
    UNION ALL BY NAME
    SELECT station_name AS metro_station, line AS metro_line, year_opened, true AS registered FROM metro_stations
)
WHERE metro_station IS NOT NULL AND metro_line IS NOT NULL
GROUP BY metro_station, metro_line
