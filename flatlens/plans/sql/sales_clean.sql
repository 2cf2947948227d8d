SELECT
    id, date_posted, listing_year, listing_month, listing_quarter, market_type, district, okrug, lat, lon, total_area,
    rooms, rooms_group, floor, total_floors, is_first_floor, is_last_floor, floor_ratio, metro_station, metro_line,
    metro_distance_min, to_center_km, distance_to_center_group, sale_price_group, price_rub, price_mln, price_per_sqm,
    mortgage_rate_at_listing
FROM (SELECT * FROM secondary_clean UNION ALL BY NAME SELECT * FROM new_builds_clean)
