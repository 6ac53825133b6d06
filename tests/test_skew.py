import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starcast.operators.alternating import sided
from starcast.operators.ordering import add_row_numbers, compute_running_totals
from starcast.operators.skew import (
    get_hot_shares,
    lookup,
    mark_hot_keys,
    tiled_join,
    top_k,
)
from starcast.session import session_settings
from starcast.workspace import materialize
from tests.helpers import assert_rows, make_df, physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def one_hot_group(spark):
    rng = random.Random(3)
    rows = [
        (
            "hot" if position % 2 else f"key{rng.randrange(40)}",
            position,
            rng.choice([None, *range(9)]),
        )
        for position in rng.sample(range(5000), 900)
    ]
    return make_df(spark, rows, "key string, position int, value int")


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_lookup_salts_marked_hot_keys_and_nulls(spark):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key"
    )
    df = mark_hot_keys(
        materialize(spark.range(9000).selectExpr("id", key_expr)), ["key"]
    )
    derived_df = materialize(
        df.filter("id >= 0").selectExpr("id", "key AS renamed").distinct()
    )
    assert get_hot_shares(derived_df, "renamed") == {"hot": pytest.approx(1 / 3)}

    counts_df = derived_df.groupBy("renamed").count()
    for how in ("left", "inner", "left_semi", "left_anti"):
        joined_df = lookup(derived_df, counts_df, "renamed", how)
        assert_rows(joined_df, derived_df.join(counts_df, "renamed", how))
        assert get_max_partition_size(joined_df) < 2000


def test_hot_keys_are_marked_per_column(spark):
    df = materialize(
        spark.range(9000).selectExpr(
            "if(id % 3 = 0, 7, -id) AS a", "string(id % 2) AS b", "id AS c"
        )
    )
    marked_df = mark_hot_keys(df, ["a", "b", "c"])
    assert [get_hot_shares(marked_df, key) for key in "abc"] == [
        {"7": 1 / 3},
        {"0": 0.5, "1": 0.5},
        {},
    ]
    assert get_hot_shares(mark_hot_keys(df.filter("c < 0"), ["a"]), "a") == {}


def test_aqe_splits_unmarked_skew_in_lookup_but_not_in_plain_join(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "uuid() AS text"
    )
    counts_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }

    def uses_skew_join(joined_df):
        totals_df = (
            joined_df.groupBy("key")
            .agg(F.max("text"), F.max("count"))
            .filter("`max(count)` > 1")
        )
        assert [row[2] for row in totals_df.collect()] == [20_000]
        return "skew=true" in physical_plan(totals_df)

    with session_settings(spark, skew_join_conf):
        assert uses_skew_join(lookup(df, counts_df, "key"))
        assert not uses_skew_join(df.join(counts_df, "key", "left"))


def test_prepartitioned_ratings_avoid_reshuffle_and_are_unpersisted(spark):
    ratings_df = spark.range(9000).selectExpr(
        "string(id) AS user_id", "string(if(id % 3 = 0, 0, id % 500)) AS item_id"
    )
    items_df = materialize(ratings_df.groupBy("item_id").count())
    with sided(materialize(ratings_df)) as partitioned_ratings:
        joined_df = partitioned_ratings.with_other_side("user_id", items_df)
        assert (
            len(joined_df.collect()) == 9000
            and get_max_partition_size(joined_df) < 2000
        )
        join_to_cache_plan = (
            physical_plan(joined_df)
            .partition("Join")[2]
            .partition("InMemoryTableScan")[0]
        )
        assert "Exchange" not in join_to_cache_plan and "Sort" not in join_to_cache_plan
    assert not any(df.is_cached for df in partitioned_ratings.by.values())


def test_lookup_matches_int_to_bigint_keys_and_never_matches_nulls(spark):
    df = make_df(spark, [(1,), (2,), (None,)], "key int")
    lookup_df = make_df(spark, [(1, "one"), (None, "none")], "key bigint, name string")
    assert_rows(lookup(df, lookup_df, "key"), [(1, "one"), (2, None), (None, None)])


def test_tiled_join_distributes_hot_key_without_losing_rows(spark):
    left_df = make_df(
        spark,
        [("hot", n) for n in range(120)] + [("a", 1), ("b", 1)],
        "key string, x int",
    )
    right_df = make_df(
        spark,
        [("hot", n) for n in range(90)] + [("a", 2), ("c", 2)],
        "key string, y int",
    )
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=10)
    assert_rows(
        joined_df,
        [("hot", *pair) for pair in itertools.product(range(120), range(90))]
        + [("a", 1, 2)],
    )
    assert get_max_partition_size(joined_df) < 120 * 90 / 4


def test_top_k_limits_groups_before_shuffle(one_hot_group):
    top_df = top_k(one_hot_group, ["key"], [F.desc("position")], 3)
    hot_positions = sorted(
        (row.position for row in one_hot_group.collect() if row.key == "hot"),
        reverse=True,
    )
    assert [
        (row.place, row.position) for row in top_df.collect() if row.key == "hot"
    ] == list(enumerate(hot_positions[:3], 1))
    assert "row_number(), 3, Partial" in physical_plan(top_df)


@pytest.mark.parametrize("by", [["key"], []])
def test_row_numbers_match_window_function(one_hot_group, by):
    expected = (
        F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("position"))) - 1
    )
    assert_rows(
        add_row_numbers(one_hot_group, by, [F.desc("position")], "n"),
        one_hot_group.withColumn("n", expected),
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.min])
def test_running_totals_match_window_function(one_hot_group, aggregate):
    expected = aggregate("value").over(Window.partitionBy("key").orderBy("position"))
    totals_df = compute_running_totals(
        one_hot_group, ["key"], ["position"], {"value": aggregate}
    )
    assert_rows(totals_df, one_hot_group.withColumn("value", expected))
    assert (
        get_max_partition_size(totals_df) < one_hot_group.filter("key = 'hot'").count()
    )


def test_lookup_on_unskewed_key_adds_no_extra_shuffle(spark):
    df = mark_hot_keys(
        materialize(spark.range(9000).selectExpr("string(id % 900) AS key")), ["key"]
    )
    counts_df = df.groupBy("key").count()
    plain_join_plan = physical_plan(df.join(counts_df, "key", "left"))
    assert (
        physical_plan(lookup(df, counts_df, "key")).count("Exchange")
        == plain_join_plan.count("Exchange")
        == 2
    )
