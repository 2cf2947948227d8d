"""Definitions of the three listing markets and the key columns their tables share."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Unit:
    """A display unit for monetary amounts, with its column suffix and value in roubles."""

    suffix: str
    roubles: int


MILLIONS = Unit("mln", 1_000_000)
THOUSANDS = Unit("thousand", 1_000)


@dataclass(frozen=True)
class Market:
    """A raw listing table, its display name and its asking price columns."""

    table: str
    label: str
    price: str
    unit_price: str
    unit: Unit


RESALES = Market(
    "secondary_market", "Secondary Market", "price_rub", "price_per_sqm", MILLIONS
)
RENTALS = Market("rentals", "Rentals", "monthly_rent_rub", "rent_per_sqm", THOUSANDS)
NEW_BUILDS = Market("new_builds", "New Builds", "price_rub", "price_per_sqm", MILLIONS)

MARKETS = (RESALES, RENTALS, NEW_BUILDS)
SALE_MARKETS = (RESALES, NEW_BUILDS)

# Maps each listing table in the cleaned layer to the markets it contains.
CLEAN_TABLES = {
    "secondary_clean": (RESALES,),
    "rentals_clean": (RENTALS,),
    "new_builds_clean": (NEW_BUILDS,),
    "sales_clean": SALE_MARKETS,
}

# An okrug is a group of districts. District names are not unique across okrugs, so districts need a composite key.
DISTRICT_KEYS = ("okrug", "district")
MONTH_KEYS = ("listing_year", "listing_month")
