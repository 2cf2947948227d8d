from collections import Counter

import pytest

from flatlens.frames import create_small_dataframe
from flatlens.markets import MARKETS
from flatlens.operators.cleaning import clean_listings
from flatlens.operators.repeats import count_row_occurrences, deduplicate_rows
from flatlens.sources.raw import read_source
from tests.comparing import assert_same_rows

SCHEMA = "id string, a long, b long, left string, right string, x double"

# Rows that would collide under a naive fingerprint: different null positions, shifted field boundaries, empty vs. null.
NEAR_DUPLICATE_ROWS = [
    ("1", 5, None, None, None, None),
    ("1", None, 5, None, None, None),
    ("1", None, None, "ab", "c", None),
    ("1", None, None, "a", "bc", None),
    ("1", None, None, "a,1:b", None, None),
    ("1", None, None, "a", "b,", None),
    # Synthetic test data: two strings crafted to cause an XXH64 hash collision.
    ("1", None, None, "!!!~~~~!" + "x" * 24 + "!!!!~!~~" + "y" * 24, None, None),
    ("1", None, None, '5#j^"SK"' + "x" * 24 + "!!!!81>g" + "y" * 24, None, None),
    ("1", None, None, "", None, None),
    ("1", None, None, None, "", None),
    ("1", None, None, "A ", None, None),
    ("1", None, None, "a", None, None),
    ("1", None, None, None, None, None),
    (None, None, None, None, None, None),
    ("1", 0, None, None, None, None),
    ("1", None, None, None, None, 0.0),
    ("1", None, None, None, None, -0.0),
]


@pytest.mark.parametrize(("keep", "width"), [(None, 6), (["a", "id"], 2), (["id"], 1)])
def test_deduplication_compares_columns_excluded_from_output(spark, keep, width):
    rows = NEAR_DUPLICATE_ROWS + NEAR_DUPLICATE_ROWS[::3]
    df = create_small_dataframe(spark, rows, SCHEMA).repartition(3)
    row_counts = Counter(rows)
    assert_same_rows(
        deduplicate_rows(df, keep).collect(), [row[:width] for row in row_counts]
    )
    assert_same_rows(
        count_row_occurrences(df, keep).collect(),
        [(*row[:width], count) for row, count in row_counts.items()],
    )


def test_null_positions_distinguish_rows_in_wide_table(spark):
    df = spark.range(140).selectExpr(
        "0 AS key", *(f"if(id % 70 = {n}, 1, null) AS c{n}" for n in range(70))
    )
    assert_same_rows(count_row_occurrences(df, ["key"]).collect(), [(0, 2)] * 70)


@pytest.mark.parametrize("market", MARKETS, ids=lambda market: market.table)
def test_cleaning_with_column_pruning_matches_full_cleaning(spark, rough_dir, market):
    raw_df = read_source(spark, rough_dir, market.table)
    pruned_df = clean_listings(raw_df, market, ["okrug", "floor_ratio", "listing_year"])
    assert set(pruned_df.columns) == {
        "okrug",
        "floor_ratio",
        "listing_year",
        market.price,
        market.unit_price,
    }
    assert_same_rows(
        pruned_df.collect(),
        clean_listings(raw_df, market).select(pruned_df.columns).collect(),
    )
