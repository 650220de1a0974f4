"""Tests for tiling, sampling and joining intermediate tables, and for connected components."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparing import assert_rows
from topicsieve.llm.components import connected_components
from topicsieve.llm.frames import (
    STORING_SETTINGS,
    bounded_sample,
    prepare_join_side,
    store,
    tiled,
)
from topicsieve.operators.lookup import BUDGET_SETTING
from topicsieve.sources.tables import create_local_dataframe


def test_tiled_join_emits_each_pair_once_and_splits_hot_key(spark):
    df = spark.range(330).selectExpr("if(id < 300, 0, id % 10 + 1) AS key", "id")
    left_df, right_df = tiled(df, df, "key", "id", lit(1 / 32))
    join_keys = ["key", "tile_row", "tile_column"]
    pairs = (
        left_df.alias("a")
        .join(right_df.alias("b"), join_keys)
        .select("a.id", "b.id")
        .collect()
    )
    assert len(pairs) == len(set(pairs)) == 300**2 + 10 * 3**2
    assert left_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 64


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, "id", 300).collect()
    assert 250 < len(sample) <= 300
    assert sample == bounded_sample(df.repartition(7), "id", 300).collect()
    assert bounded_sample(df, "id", 5000).count() == 5000


def test_broadcasts_only_tables_within_budget(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BUDGET_SETTING, "4000")
    for n_rows, is_broadcast in ((100, True), (101, False)):
        joined_df = spark.range(1000).join(prepare_join_side(spark.range(n_rows)), "id")
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert ("Broadcast" in plan) == is_broadcast


def test_join_with_materialized_table_uses_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "40")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    skewed_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = skewed_df.join(store(skewed_df.groupBy("key").count()), "key", "left")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_store_leaves_session_config_unchanged(spark):
    original_conf = {name: spark.conf.get(name) for name in STORING_SETTINGS}
    store(spark.range(1))
    assert {name: spark.conf.get(name) for name in STORING_SETTINGS} == original_conf


def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    spark, after_each_store
):
    materialized_tables = []
    after_each_store(lambda _, table: materialized_tables.append(table))
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (7, 7),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in (*range(201, 300), 999)
    ]
    assert_rows(
        connected_components(
            create_local_dataframe(spark, edges * 2, "a BIGINT, b BIGINT")
        ),
        expected,
    )
    assert len(materialized_tables) <= 2 * 16
