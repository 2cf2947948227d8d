-- Each listing is measured against the whole register.
WITH measured AS (
    SELECT
        id, lat, lon, metro_station,
        (
            SELECT min({
                km: 2 * 6371 * asin(sqrt(least(1,
                    sin(radians(station.lat - flat.lat) / 2) ** 2
                    + cos(radians(flat.lat)) * cos(radians(station.lat)) * sin(radians(station.lon - flat.lon) / 2) ** 2
                ))),
                name: station_name,
                line: line
            })
            FROM raw_stations AS station
            WHERE abs(station.lat) <= 90 AND abs(station.lon) <= 180 AND abs(flat.lat) <= 90 AND abs(flat.lon) <= 180
        ) AS closest
    FROM trimmed_resales AS flat
)
SELECT
    id, lat, lon, metro_station, closest.name AS nearest_station, closest.line AS nearest_line,
    closest.km AS distance_km, metro_station = closest.name AS names_nearest
FROM measured
