"""Test bin assignment and that the rows sampled for bin edges do not depend on the fraction of examples ranked."""

import numpy as np
import pyarrow as pa

from flatlens.models import growing
from flatlens.models.trees import FeatureBins
from tests.examples import make_training_examples


def test_bin_edge_sample_is_independent_of_ranked_fraction(spark, monkeypatch):
    monkeypatch.setattr(growing, "_EDGE_ROWS", 100)
    examples = make_training_examples(spark, 3000, kinds=30)
    sample_1pct, sample_10pct, sample_full = (
        growing._sample_inputs(examples, 42, fraction) for fraction in (0.01, 0.1, 1)
    )
    assert len(sample_full) == 100
    assert sample_1pct == sample_10pct == sample_full


def test_bins_numeric_values_without_searchsorted(monkeypatch):
    bins = FeatureBins([[], [0.0], [*range(31)], [*range(300)]], [])
    values = [-np.inf, np.inf, np.nan, -0.0, *np.arange(-1, 301, 0.5)]
    expected = [np.searchsorted(edges, values) for edges in bins.edges]
    features = pa.array([[value] * 4 for value in values])
    monkeypatch.setattr(np, "searchsorted", None)
    assert np.array_equal(bins.codes(features), expected)
