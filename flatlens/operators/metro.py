"""Station-level summaries and nearest-station search using the metro station reference table."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from flatlens.functions.geo import EARTH_RADIUS_KM, great_circle_km, is_valid_coordinate
from flatlens.operators.joins import Lookup
from flatlens.operators.marts import compute_median_yields
from flatlens.operators.statistics import summarize
from flatlens.sources.scratch import checkpoint_table

_GRID_CELL_KEYS = ("cell_row", "cell_column")
_STATIONS_PER_BLOCK = 1000


def build_station_summary(
    sales: DataFrame, rentals: DataFrame, stations: DataFrame
) -> DataFrame:
    """Summarize prices, rents and gross yield for each (station, line) in the listings or the reference table."""
    keys = ["metro_station", "metro_line"]
    renamed_stations = stations.withColumnsRenamed(
        {"station_name": "metro_station", "line": "metro_line"}
    )
    station_reference = summarize(
        renamed_stations,
        keys,
        {"entries": count("*"), "year_opened": F.min("year_opened")},
    )
    return (
        compute_median_yields(sales, rentals, keys, "full")
        .join(station_reference, keys, "full")
        .selectExpr(
            *keys,
            "entries IS NOT NULL AS in_register",
            "year_opened",
            "coalesce(sale_listings, 0) AS sale_listings",
            "coalesce(rental_listings, 0) AS rental_listings",
            "median_sale_price_rub",
            "median_monthly_rent_rub",
            "rental_yield_pct",
        )
    )


def nearest_station(
    listings: DataFrame, stations: DataFrame, cell_degrees: float = 0.01
) -> DataFrame:
    """Find each listing's nearest station, with no distance limit, and flag whether it matches the listed station.

    Listings are assigned to grid cells. Each occupied cell gets the candidate stations that could be nearest to a point
    in it, and distances are computed only to those candidates. Cell size affects performance but not the result. Ties
    are broken by station name, then line.
    """
    lat, lon = col("lat"), col("lon")
    cell_columns = {
        name: when(is_valid_coordinate(lat, lon), floor(coord / cell_degrees))
        for name, coord in zip(_GRID_CELL_KEYS, (lat, lon))
    }
    gridded_df = listings.select("id", "lat", "lon", "metro_station").withColumns(
        cell_columns
    )
    candidates = _find_candidate_stations(
        gridded_df.select(*_GRID_CELL_KEYS).distinct().dropna(), stations, cell_degrees
    )
    nearest = array_min(_station_distances(col("stations"), lat, lon))
    return (
        Lookup(candidates, _GRID_CELL_KEYS)
        .attach(gridded_df)
        .withColumn("nearest", nearest)
        .selectExpr(
            "id",
            "lat",
            "lon",
            "metro_station",
            "nearest.station.name AS nearest_station",
            "nearest.station.line AS nearest_line",
            "nearest.km AS distance_km",
            "metro_station = nearest.station.name AS names_nearest",
        )
    )


def _station_distances(stations: Column, lat: Column, lon: Column) -> Column:
    """Map an array of stations to (km, station) structs, which sort by distance, then station name and line."""
    return transform(
        stations,
        lambda station: struct(
            great_circle_km(lat, lon, station["lat"], station["lon"]).alias("km"),
            station.alias("station"),
        ),
    )


def _find_candidate_stations(
    cells: DataFrame, stations: DataFrame, cell_degrees: float
) -> DataFrame:
    """Return, for each grid cell, the ``stations`` that could be nearest to a point in it.

    By the triangle inequality, a candidate is at most one cell diagonal farther from the cell's centre than the
    centre's nearest station. Stations are searched in blocks of bounded size, so the table can be arbitrarily large.
    """
    first_station = expr(
        "min(struct(station_name AS name, line IS NULL AS no_line, line, lat, lon)) AS station"
    )
    locations = checkpoint_table(
        stations.filter(is_valid_coordinate(col("lat"), col("lon")))
        .groupBy("lat", "lon")
        .agg(first_station)
    )
    block_count = locations.count() // _STATIONS_PER_BLOCK + 1
    blocks = locations.groupBy(
        pmod(F.hash("lat", "lon"), lit(block_count)).alias("block")
    ).agg(collect_list("station").alias("stations"))
    cell_centre = [(col(name) + 0.5) * cell_degrees for name in _GRID_CELL_KEYS]
    diagonal_km = 1.5 * math.radians(cell_degrees) * EARTH_RADIUS_KM
    radius_filter = "filter(near, one -> one.km <= reach)"
    cell_block_pairs = cells.withColumn(
        "block", explode(sequence(lit(0), lit(block_count - 1)))
    )
    return (
        Lookup(blocks, ["block"])
        .attach(cell_block_pairs, "inner")
        .withColumn("near", _station_distances(col("stations"), *cell_centre))
        .withColumn("reach", array_min("near.km") + diagonal_km)
        .groupBy(*_GRID_CELL_KEYS)
        .agg(
            F.min("reach").alias("reach"),
            expr(f"flatten(collect_list({radius_filter})) AS near"),
        )
        .selectExpr(*_GRID_CELL_KEYS, f"{radius_filter}.station AS stations")
    )
