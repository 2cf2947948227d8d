"""Bootstrap confidence intervals for district yields, computed without resampling the listings.

The median of a resample is the original value at a random rank, and that rank's distribution depends only on the
group size: the middle order statistic of n uniform draws follows a beta distribution. Ranks are therefore sampled
instead of rows, and only the values near each group's median are needed.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatlens.frames import union_with_source
from flatlens.functions.hashing import SEED
from flatlens.functions.numbers import MONTHS_PER_YEAR
from flatlens.markets import DISTRICT_KEYS
from flatlens.operators.order_statistics import find_ranked_values

# The sampled rank has a standard deviation of sqrt(n) / 2, so keep ranks within 8 standard deviations of the median.
_NEAR_MEDIAN_CONDITION = "last_rank >= total / 2 - 4 * sqrt(total) AND first_rank <= total / 2 + 4 * sqrt(total)"

_SCHEMA = """
    okrug string, district string, sale_listings bigint, rental_listings bigint,
    rental_yield_pct double, low_yield_pct double, high_yield_pct double
"""


def bootstrap_yield_intervals(
    sales: DataFrame,
    rentals: DataFrame,
    confidence: float = 0.95,
    replicates: int = 4000,
    seed: int = SEED,
) -> DataFrame:
    """Compute gross yield and its percentile bootstrap interval for each district with both sales and rentals."""
    amounts_by_side = {
        side: df.selectExpr(
            *DISTRICT_KEYS, f"double({column}) AS amount", "1L AS weight"
        ).dropna()
        for side, df, column in (
            ("sale", sales, "price_rub"),
            ("rent", rentals, "monthly_rent_rub"),
        )
    }
    near_median_df = find_ranked_values(
        union_with_source("side", amounts_by_side),
        [*DISTRICT_KEYS, "side"],
        expr(_NEAR_MEDIAN_CONDITION),
    )
    interval_quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    # Both functions are nested so they are pickled by value and executors do not need this package installed.
    def bootstrap_medians(pdf: pd.DataFrame, rng: np.random.Generator) -> np.ndarray:
        """Return the observed median followed by the median of each bootstrap replicate."""
        size = int(pdf["total"].iloc[0])
        half = (size + 1) // 2
        lower = rng.beta(half, size - half + 1, replicates)
        upper = (
            lower
            if size % 2
            else lower + (1 - lower) * rng.beta(1, size - half, replicates)
        )
        ranks = np.column_stack(
            [
                [(size - 1) // 2, size // 2],
                (np.stack([lower, upper]) * size).astype(np.int64),
            ]
        )
        indices = np.searchsorted(pdf["last_rank"].to_numpy(), ranks)
        return pdf["amount"].to_numpy().take(indices, mode="clip").mean(axis=0)

    def compute_interval(district_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        by_side = dict(list(pdf.sort_values("last_rank").groupby("side")))
        if len(by_side) < 2:
            return pd.DataFrame()
        sale = by_side["sale"]
        rent = by_side["rent"]
        rng = np.random.default_rng(seed)
        yields = (
            bootstrap_medians(rent, rng)
            * MONTHS_PER_YEAR
            / bootstrap_medians(sale, rng)
            * 100
        )
        low, high = np.quantile(yields[1:], interval_quantiles, method="inverted_cdf")
        return pd.DataFrame(
            [
                (
                    *district_key,
                    sale["total"].iloc[0],
                    rent["total"].iloc[0],
                    yields[0],
                    low,
                    high,
                )
            ]
        )

    return near_median_df.groupBy(*DISTRICT_KEYS).applyInPandas(
        compute_interval, _SCHEMA
    )
