"""Bands and labels used to group listings on the dashboard."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when


@dataclass(frozen=True)
class Bands:
    """Band labels keyed by inclusive upper bound, in ascending order. The first band also includes ``lowest``."""

    labels: dict[float, str]
    lowest: float = 0

    def of(self, value: Column) -> Column:
        """Return the label of the band containing the value, or null if it is out of range."""
        label_expr = when(value < self.lowest, None)
        for upper_bound, label in self.labels.items():
            label_expr = label_expr.when(value <= upper_bound, label)
        return label_expr


# Kilometres from the city centre.
DISTANCE_BANDS = Bands(
    {5: "0-5 km", 10: "5-10 km", 15: "10-15 km", 25: "15-25 km", 100: "25+ km"}
)

# Sale price in millions of roubles.
SALE_PRICE_BANDS = Bands(
    {
        7: "<7 mln RUB",
        10: "7-10 mln RUB",
        15: "10-15 mln RUB",
        25: "15-25 mln RUB",
        50: "25-50 mln RUB",
        10_000: "50+ mln RUB",
    }
)

# Monthly rent in thousands of roubles.
RENT_BANDS = Bands(
    {
        30: "<30k RUB",
        50: "30-50k RUB",
        70: "50-70k RUB",
        100: "70-100k RUB",
        150: "100-150k RUB",
        10_000: "150k+ RUB",
    }
)

# Gross yield in percent. A yield above 100 indicates an incorrect price, so it is not scored.
INVESTMENT_SCORES = Bands({5: "Low Yield", 6: "Medium Yield", 100: "High Yield"})


def rooms_group(rooms: Column) -> Column:
    """Format a room count as ``Studio``, ``1 room``, ``2 rooms`` and so on."""
    plural_label = concat(rooms.cast("string"), lit(" rooms"))
    return when(rooms == 0, "Studio").when(rooms == 1, "1 room").otherwise(plural_label)


def yes_no(flag: Column) -> Column:
    """Format a boolean as ``Yes`` or ``No``, preserving nulls."""
    return when(flag, "Yes").when(~flag, "No")
