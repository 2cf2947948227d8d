WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS number FROM trimmed_rentals)
SELECT
    flat.id, flat.date_posted, flat.okrug, flat.district, flat.rooms, flat.total_area, flat.monthly_rent_rub,
    count(sale.id) AS comparables,
    avg(sale.price_per_sqm) * flat.total_area AS estimated_price_rub,
    flat.monthly_rent_rub * 12 / estimated_price_rub * 100 AS rental_yield_pct
FROM numbered AS flat LEFT JOIN trimmed_resales AS sale
    ON sale.okrug = flat.okrug AND sale.district = flat.district AND sale.rooms = flat.rooms
    AND sale.date_posted BETWEEN flat.date_posted - 180 AND flat.date_posted
GROUP BY number, flat.id, flat.date_posted, flat.okrug, flat.district, flat.rooms, flat.total_area, flat.monthly_rent_rub
