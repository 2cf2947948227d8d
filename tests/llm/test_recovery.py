import pytest

import corpus_pipeline
from flatlens.llm import queries
from tests.losses import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, queries.simhash_groups, queries.repeated_passage_removal],
)
def test_query_recovers_from_shuffle_loss(spark, small_dir, tight_limits, query):
    assert_recovers_from_shuffle_loss(query, spark, small_dir)
