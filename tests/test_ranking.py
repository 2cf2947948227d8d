"""Ranks are exact, and use a lookup table of distinct values only where values are densely clustered."""

from unittest.mock import Mock

import numpy as np
import pytest

from flatlens import settings
from flatlens.operators import ranking
from tests.building import override_spark_conf


@pytest.mark.parametrize(
    ("spread", "is_crowded"), [(1e-3, False), (1e-6, False), (1e-12, True)]
)
def test_only_densely_clustered_values_use_per_value_lookup(
    spark, monkeypatch, spread, is_crowded
):
    edge_cases_expr = "array(null, double('nan'), double('inf'), double('-inf'), 0d, -0d, -3d, -3.001d)"
    value_expr = f"if(id < 24, get({edge_cases_expr}, int(id % 8)), 5 + id % 1500 * {spread}d) AS value"
    df = spark.range(2000).selectExpr("id", "nullif(id % 3, 2) AS key", value_expr)
    monkeypatch.setattr(ranking, "Lookup", Mock(wraps=ranking.Lookup))
    with override_spark_conf(spark, {settings.MAX_TASK_VALUES: 6000}):
        actual_pdf = ranking.with_descending_rank(
            df, ["key"], "value", "rank"
        ).toPandas()
    assert list(actual_pdf.columns) == ["id", "key", "value", "rank"]
    assert sorted(actual_pdf["id"]) == list(range(2000))
    expected = actual_pdf.groupby("key")["value"].rank(method="min", ascending=False)
    assert np.array_equal(actual_pdf["rank"], expected, equal_nan=True)
    assert (ranking.Lookup.call_args.args[0].count() > 100) == is_crowded
