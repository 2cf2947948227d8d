from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from flatlens import settings
from flatlens.frames import create_small_dataframe
from flatlens.operators import distributions
from flatlens.operators.distributions import (
    Distribution,
    describe_column,
    describe_columns,
)
from flatlens.operators.order_statistics import find_ranked_values
from flatlens.operators.ranking import (
    sample_rows,
    get_top_k_per_group,
    get_top_k,
    with_descending_rank,
)
from flatlens.operators.statistics import (
    Quantile,
    QuantileSearch,
    median,
    summarize,
    compute_weighted_quantiles,
)
from tests.building import NAN, override_spark_conf
from tests.comparing import assert_same_rows, column, physical_plan

QUANTILES = {"lowest": 0.0, "p01": 0.01, "middle": 0.5, "p75": 0.75, "highest": 1.0}


def make_edge_case_groups():
    rng = np.random.default_rng(3)
    return {
        "prices": rng.lognormal(16, 0.6, 1001).round(),
        "signs": np.r_[rng.normal(0, 1, 300), np.zeros(40), -np.zeros(40)],
        "ties": np.r_[np.full(500, 7.0), [1.0, 9.0]],
        "narrow": 58.4 + rng.random(400) * 1e-6,
        "neighbours": 1 + np.arange(200) * np.finfo(float).eps,
        "tiny": rng.random(100) * 1e-300,
        "gap": np.r_[np.full(50, 1.0), np.full(50, 1e15)],
        "single": np.array([-3.0]),
    }


def test_grouped_quantiles_match_numpy(spark, either_plan):
    groups = make_edge_case_groups()
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_small_dataframe(
        spark,
        [*rows, ("ties", None), ("blank", None), (None, 1.0)],
        "name string, x double",
    )
    measures = {"known": count("x")} | {
        name: Quantile("x", fraction) for name, fraction in QUANTILES.items()
    }
    actual = {
        row.name: row[1:]
        for row in summarize(df.repartition(5), ["name"], measures).collect()
    }
    assert actual.pop("blank") == (0, None, None, None, None, None)
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        expected = (len(values), *np.quantile(values, list(QUANTILES.values())))
        assert actual[name] == pytest.approx(expected, rel=1e-14, abs=0), name


def test_direct_and_distributed_plans_match_exactly(spark):
    df = spark.range(3000).selectExpr(
        "id % 7 AS key", "sqrt(id) * 1e5 AS x", "id % 13 AS y"
    )
    measures = {"x": Quantile("x", 0.99), "y": median("y")}
    direct_rows = sorted(summarize(df, ["key"], measures).collect())
    with override_spark_conf(spark, {settings.MAX_TASK_VALUES: 100}):
        distributed_df = summarize(df, ["key"], measures)
        assert sorted(distributed_df.collect()) == direct_rows
    assert "collect_list" not in physical_plan(distributed_df)


def test_global_aggregation_always_returns_one_row(spark, either_plan):
    df = spark.range(100).selectExpr("double(null) AS x")
    measures = {"rows": count("*"), "middle": median("x")}
    assert [tuple(row) for row in summarize(df, [], measures).collect()] == [
        (100, None)
    ]
    assert [tuple(row) for row in summarize(df.limit(0), [], measures).collect()] == [
        (0, None)
    ]


@pytest.mark.parametrize("parts", [3, 4096])
def test_describe_columns_matches_numpy(spark, monkeypatch, parts):
    monkeypatch.setattr(distributions, "_PARTS", parts)
    columns = make_edge_case_groups()
    rows = list(zip_longest(*([*values.tolist(), NAN] for values in columns.values())))
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    ).repartition(5)
    for name, stats in describe_columns(
        df, list(columns), list(QUANTILES.values())
    ).items():
        values = columns[name]
        assert (stats.count, stats.nulls) == (len(values), len(rows) - len(values))
        assert (stats.min, stats.max) == (values.min(), values.max())
        assert stats.quantiles == pytest.approx(
            np.quantile(values, list(QUANTILES.values())), rel=1e-14, abs=0
        ), name
        assert (stats.mean, stats.variance) == pytest.approx(
            (values.mean(), values.var()), rel=1e-6, abs=1e-25
        ), name


def test_describe_column_handles_null_constant_and_infinite_values(spark):
    df = spark.range(9).selectExpr(
        "bigint(null) AS blank",
        "0.1D AS `same.value`",
        "if(id = 8, 'inf', '1') AS wild",
    )
    assert describe_column(df, "blank", 0.5) == Distribution(0, 9, (None,))
    assert describe_column(df.limit(0), "blank", 0.5) == Distribution(0, 0, (None,))
    assert describe_column(df, "same.value", 0.5) == Distribution(
        9, 0, (0.1,), 0.1, 0.0, 0.1, 0.1
    )
    assert describe_column(df, "wild", 0.5, 1).quantiles == (1.0, float("inf"))


def test_global_and_single_group_quantiles_match_exactly(spark):
    df = spark.range(3000).selectExpr("0 AS key", "sqrt(id) * 1e5 AS x", "id % 13 AS y")
    measures = {"x": Quantile("x", 0.99), "y": median("y")}
    assert (
        summarize(df, [], measures).collect()
        == summarize(df, ["key"], measures).drop("key").collect()
    )


def test_quantile_at_integer_rank_is_exact(spark):
    df = spark.range(101).selectExpr("pow(1000, least(id, 9)) AS x")
    assert summarize(df, [], {"low": Quantile("x", 0.07)}).first().low == 1e21


def test_weighted_quantiles_use_frequency_weights_and_keep_null_keys(
    spark, either_plan
):
    rng = np.random.default_rng(5)
    amounts = rng.integers(1, 500, 90).astype(float)
    weights = rng.integers(1, 9, 90)
    rows = [
        (key, float(amount), int(weight))
        for key in ("a", None)
        for amount, weight in zip(amounts, weights)
    ]
    result_df = compute_weighted_quantiles(
        create_small_dataframe(spark, rows, "key string, amount double, weight long"),
        ["key"],
        QUANTILES,
    )
    expected = np.quantile(
        np.repeat(amounts, weights), list(QUANTILES.values())
    ).tolist()
    assert_same_rows(
        result_df.collect(),
        [(key, int(weights.sum()), *expected) for key in ("a", None)],
    )


def test_find_ranked_values_returns_only_values_at_requested_ranks(spark, either_plan):
    values_df = spark.range(1000).selectExpr(
        "double(id div 3) AS amount", "1L AS weight"
    )
    result_df = find_ranked_values(
        values_df, [], F.expr("last_rank >= 301 AND first_rank <= 306")
    )
    assert_same_rows(
        result_df.collect(),
        [(100.0, 300, 302, 1000), (101.0, 303, 305, 1000), (102.0, 306, 308, 1000)],
    )


def test_quantile_rejects_out_of_range_fraction():
    with pytest.raises(ValueError, match="between 0 and 1"):
        Quantile("x", 50)


def test_sample_does_not_depend_on_partitioning(spark):
    df = spark.range(500).selectExpr("string(id) AS id")
    first, second = (
        column(sample_rows(input_df, "id", 20), "id")
        for input_df in (df, df.repartition(7))
    )
    assert first == second
    assert len(set(first)) == 20


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_df = get_top_k_per_group(
        spark.range(100).selectExpr("id", "nullif(id % 3, 2) AS key"),
        ["key"],
        2,
        desc("id"),
    )
    assert_same_rows(top_df.collect(), [(99, 0, 1), (96, 0, 2), (97, 1, 1), (94, 1, 2)])
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_top_k_ranks_are_consecutive_when_limit_is_optimized_away(spark):
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = get_top_k(spark.range(8, numPartitions=4), 10, desc("id"))
        assert [tuple(row) for row in ranked_df.collect()] == [
            (rank, 8 - rank) for rank in range(1, 9)
        ]


def test_descending_rank_handles_groups_spanning_partitions(spark, either_plan):
    df = spark.range(500).selectExpr(
        "id", "nullif(greatest(id % 9, 6), 8) AS key", "nullif(id % 97, 5) AS value"
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_pdf = with_descending_rank(df, ["key"], "value", "rank").toPandas()
    expected = ranked_pdf.groupby("key")["value"].rank(method="min", ascending=False)
    assert np.array_equal(ranked_pdf["rank"], expected, equal_nan=True)


def test_quantile_search_is_reusable_across_groupings(spark, either_plan):
    df = spark.range(400).selectExpr(
        "nullif(id % 3, 2) AS a", "string(id % 5) AS b", "double(id * id % 89) AS x"
    )
    search = QuantileSearch(df, [["a"], ["a", "b"], ["b"]], [median("x")])
    pdf = df.toPandas()
    for keys in (["a"], ["b", "a"], ["b"]):
        result_df = summarize(
            search, keys, {"rows": count("*"), "middle": median("x")}
        ).orderBy(keys)
        assert column(result_df, "middle") == pdf.groupby(keys)["x"].median().tolist()


def test_extra_groupings_add_no_columns_to_quantile_search(spark, tight_limits):
    key_exprs = {"a": "nullif(id % 3, 2)", "b": "id % 5", "c": "id % 7"}
    df = spark.range(400).selectExpr(
        *(f"{expr} AS {name}" for name, expr in key_exprs.items()), "id * id % 89 AS x"
    )
    single_search, multi_search = (
        QuantileSearch(df, [[name] for name in names], [median("x")])
        for names in ("a", "abc")
    )
    assert len(multi_search._found.columns) == len(single_search._found.columns)
    for name in key_exprs:
        result_df = summarize(multi_search, [name], {"middle": median("x")})
        assert (
            dict(result_df.collect())
            == df.toPandas().groupby(name)["x"].median().to_dict()
        )
