"""Declared schemas for all sources, in file column order. Dates stay strings until cleaning validates them."""


def _columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


_RENTALS_DDL = """
    id string, date_posted string, district string, okrug string, lat double, lon double, total_area double,
    rooms bigint, floor bigint, total_floors bigint, building_year bigint, building_type string, renovation string,
    furnished boolean, pets_allowed boolean, deposit_months bigint, metro_station string, metro_line string,
    metro_distance_min bigint, to_center_km double, monthly_rent_rub bigint, rent_per_sqm bigint
"""

SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "secondary_market": _columns("""
        id string, date_posted string, district string, okrug string, lat double, lon double, total_area double,
        living_area double, kitchen_area double, rooms bigint, floor bigint, total_floors bigint,
        building_year bigint, building_type string, ceiling_height double, has_balcony boolean, renovation string,
        metro_station string, metro_line string, metro_distance_min bigint, metro_distance_type string,
        to_center_km double, price_rub bigint, price_per_sqm bigint, mortgage_rate_at_listing double,
        seller_type string
    """),
    "rentals": _columns(_RENTALS_DDL),
    "new_builds": _columns("""
        id string, date_posted string, complex_id string, complex_name string, developer string,
        complex_class string, district string, okrug string, lat double, lon double, total_area double,
        rooms bigint, floor bigint, total_floors bigint, completion_year bigint, ready_status string,
        metro_station string, metro_line string, metro_distance_min bigint, to_center_km double, price_rub bigint,
        price_per_sqm bigint, deal_type string, subsidized_mortgage boolean, mortgage_rate_at_listing double
    """),
    "metro_stations": _columns("""
        station_name string, line string, lat double, lon double, year_opened bigint, to_center_km double
    """),
    "district_prices_monthly": _columns("""
        year_month string, district string, okrug string, secondary_price_per_sqm double,
        newbuild_price_per_sqm double, rental_price_per_sqm_monthly double, n_listings_secondary bigint,
        n_listings_newbuild bigint, n_listings_rental bigint, cbr_key_rate_pct double, avg_mortgage_rate_pct double,
        secondary_mom_change_pct double, newbuild_mom_change_pct double
    """),
    "rental_updates": _columns(
        f"update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, change_type string, {_RENTALS_DDL}"
    ),
    "listing_csv_lines": _columns(
        "line_id bigint, dataset string, file_name string, line_no bigint, line_text string"
    ),
}

# Input sources for a full refresh.
RAW_SOURCES = (
    "secondary_market",
    "rentals",
    "new_builds",
    "metro_stations",
    "district_prices_monthly",
)

# String columns that contain dates.
DATE_COLUMNS = ("date_posted", "year_month")


def get_source_ddl(name: str) -> str:
    """Return a source's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SOURCE_COLUMNS[name].items()
    )
