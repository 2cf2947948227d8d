import pytest
from pyspark.sql.functions import spark_partition_id

from flatlens.frames import create_small_dataframe
from flatlens.operators.joins import Lookup, as_of_join
from tests.building import override_spark_conf
from tests.comparing import assert_same_rows, column, physical_plan


def skewed_facts(spark):
    return spark.range(600, numPartitions=6).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 40 END AS key"
    )


def names(spark):
    return spark.range(30).selectExpr("nullif(id, 29) AS key", "'name ' || id AS name")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(spark, either_plan, how):
    facts_df = skewed_facts(spark)
    joined_df = Lookup(names(spark), ["key"]).attach(facts_df, how)
    assert_same_rows(
        joined_df.collect(),
        facts_df.join(names(spark), "key", how).select(joined_df.columns).collect(),
    )


def test_null_keys_match_when_match_nulls_is_enabled(spark, either_plan):
    joined_df = Lookup(names(spark), ["key"], match_nulls=True).attach(
        skewed_facts(spark)
    )
    assert column(joined_df.filter("key IS NULL"), "name") == ["name 29"] * 5


def test_only_a_small_lookup_is_broadcast(spark, request):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "SortMergeJoin" not in physical_plan(
            Lookup(names(spark), ["key"]).attach(skewed_facts(spark))
        )
    request.getfixturevalue("tight_limits")
    assert "SortMergeJoin" in physical_plan(
        Lookup(names(spark), ["key"]).attach(skewed_facts(spark))
    )


def test_duplicate_rows_are_spread_across_partitions(spark, tight_limits):
    duplicates_df = spark.range(4000, numPartitions=40).selectExpr("0L AS key")
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup(names(spark), ["key"]).attach(duplicates_df)
        partition_sizes = column(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) <= 1500


def test_as_of_join_never_matches_future_rows(spark, either_plan):
    history_df = create_small_dataframe(
        spark,
        [("a", 2, 20), ("a", 5, 50), ("b", 1, 10), (None, 1, 99)],
        "key string, day int, level int",
    )
    facts_df = create_small_dataframe(
        spark,
        [("a", 1), ("a", 2), ("a", 4), ("a", 4), ("a", 9), ("c", 3), (None, 3)],
        "key string, day int",
    )
    expected = [
        ("a", 1, None),
        ("a", 2, 20),
        ("a", 4, 20),
        ("a", 4, 20),
        ("a", 9, 50),
        ("c", 3, None),
        (None, 3, None),
    ]
    assert_same_rows(
        as_of_join(facts_df, history_df, ["key"], "day").collect(), expected
    )
