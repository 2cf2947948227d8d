import pytest

from flatlens.plans import marts
from tests.losses import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize("query", [marts.district_summary])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_dir, tight_limits, query
):
    assert_recovers_from_shuffle_loss(query, spark, small_dir)
