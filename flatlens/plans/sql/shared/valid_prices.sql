SELECT 'secondary_market' AS dataset, price_rub AS price FROM valid_resales
UNION ALL
SELECT 'rentals' AS dataset, monthly_rent_rub AS price FROM valid_rentals
UNION ALL
SELECT 'new_builds' AS dataset, price_rub AS price FROM valid_new_builds
