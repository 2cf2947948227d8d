SELECT *
FROM valid_rentals
QUALIFY monthly_rent_rub BETWEEN quantile_cont(monthly_rent_rub, 0.01) OVER () AND quantile_cont(monthly_rent_rub, 0.99) OVER ()
