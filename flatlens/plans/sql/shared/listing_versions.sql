-- Each distinct raw listing row with its number of copies.
SELECT
    'secondary_market' AS dataset, price_rub AS price, price_per_sqm AS unit_price,
    id, date_posted, total_area, rooms, floor, total_floors, copies
FROM (SELECT *, count(*) AS copies FROM raw_resales GROUP BY ALL)
UNION ALL
SELECT
    'rentals' AS dataset, monthly_rent_rub AS price, rent_per_sqm AS unit_price,
    id, date_posted, total_area, rooms, floor, total_floors, copies
FROM (SELECT *, count(*) AS copies FROM raw_rentals GROUP BY ALL)
UNION ALL
SELECT
    'new_builds' AS dataset, price_rub AS price, price_per_sqm AS unit_price,
    id, date_posted, total_area, rooms, floor, total_floors, copies
FROM (SELECT *, count(*) AS copies FROM raw_new_builds GROUP BY ALL)
