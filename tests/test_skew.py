"""Test lookups, rankings and running totals on skewed data (a third of the rows share one key)."""

import random
from dataclasses import replace
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.comparing import assert_rows
from topicsieve import predict
from topicsieve.operators import lookup as lookup_module
from topicsieve.operators.lookup import (
    BUDGET_SETTING,
    lookup,
    materialize_with_size,
    salted_join,
    estimate_size,
)
from topicsieve.operators.ranking import (
    max_row_per_key,
    with_running_totals,
    top_k_per_group,
)
from topicsieve.sources.tables import create_local_dataframe

N_ROWS = 120_000
BROADCAST_BUDGET = 4_000
N_PARTITIONS = 16


@pytest.fixture
def probe(spark):
    """Build a skewed probe side: 1/3 one matched key, 1/6 one unmatched key and 1/6 null keys."""
    key_expr = "CASE id % 6 WHEN 0 THEN 1 WHEN 1 THEN 1 WHEN 2 THEN -1 WHEN 3 THEN NULL ELSE id END"
    return spark.range(N_ROWS).selectExpr("id", f"string({key_expr}) AS key")


@pytest.fixture
def table(spark):
    return materialize_with_size(
        spark.range(N_ROWS // 2).selectExpr("string(id) AS key", "id * 2 AS value")
    )


@pytest.fixture
def broadcasts(monkeypatch) -> list:
    """Record every DataFrame that the lookup module marks for broadcast."""
    broadcast_dfs, broadcast = [], F.broadcast
    monkeypatch.setattr(
        lookup_module.F,
        "broadcast",
        lambda df: broadcast_dfs.append(df) or broadcast(df),
    )
    return broadcast_dfs


@pytest.fixture
def by_shuffle(configure) -> None:
    """Force shuffle joins and disable AQE so that Spark does not mitigate skew itself."""
    configure(BUDGET_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", N_PARTITIONS)


def assert_partitions_balanced(df) -> None:
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    assert len(sizes) == N_PARTITIONS and max(sizes) < 2.2 * sum(sizes) / N_PARTITIONS


@pytest.mark.parametrize("budget", [0, BROADCAST_BUDGET, 10**9])
def test_lookup_matches_left_join_and_respects_broadcast_budget(
    configure, probe, table, broadcasts, budget
):
    configure(BUDGET_SETTING, budget)
    table = replace(
        table, with_heat=table.frame.withColumn("heat", 10**6 / (col("value") + 1))
    )
    actual_df = lookup(probe, table, ["key"])
    expected_df = probe.join(table.frame, "key", "left")
    assert actual_df.count() == N_ROWS and actual_df.exceptAll(expected_df).isEmpty()
    assert broadcasts and all(
        estimate_size(df.drop("is_hot")).n_bytes <= budget for df in broadcasts
    )


def test_lookup_balances_matched_unmatched_and_null_keys(by_shuffle, probe, table):
    joined_df = lookup(probe.select("key"), table, ["key"])
    assert_partitions_balanced(joined_df.where("value IS NULL OR value >= 0"))
    assert joined_df.where("value = 2").count() == N_ROWS // 3


def test_salted_join_handles_mismatched_key_types(spark, by_shuffle):
    probe_df = spark.range(9000).selectExpr("id", "int(if(id % 2 = 0, 7, id)) AS key")
    lookup_df = spark.range(20).selectExpr("id DIV 2 AS key", "id AS value")
    assert_rows(
        salted_join(probe_df, lookup_df, ["key"], "id"),
        probe_df.join(lookup_df, "key", "left").collect(),
    )


def test_scoring_balances_partitions_with_frequent_unseen_word(
    spark, by_shuffle, monkeypatch, small_model
):
    joined_dfs = []
    monkeypatch.setattr(
        lookup_module,
        "salted_join",
        lambda *args: joined_dfs.append(salted_join(*args)) or joined_dfs[-1],
    )
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('novel vote w', id) AS text"
    )
    assert predict(small_model, docs_df).where("prediction = 'GCAT'").count() == 20_000
    assert_partitions_balanced(
        joined_dfs[0].where("weights IS NULL OR size(weights) > 0")
    )


@pytest.fixture(scope="module")
def grouped_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (rng.choice("aabcde"), n, rng.randrange(9))
        for n in rng.sample(range(9000), 3000)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [
        list(group)
        for _, group in groupby(sorted(rows, reverse=True), lambda row: row[0])
    ]


def test_top_k_per_group(spark, grouped_rows):
    df = create_local_dataframe(spark, grouped_rows, "name STRING, rank INT, n INT")
    expected = [
        (*row, i)
        for group in group_by_key(grouped_rows)
        for i, row in enumerate(group[:7], 1)
    ]
    assert_rows(top_k_per_group(df, ["name"], [desc("rank")], 7, "rank"), expected)


def test_running_totals_accumulate_across_range_partitions(
    spark, configure, grouped_rows
):
    configure("spark.sql.shuffle.partitions", 17)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = create_local_dataframe(spark, grouped_rows, "name STRING, rank INT, n INT")
    expected = [
        (*row, sum(n for *_, n in group), running_total)
        for group in group_by_key(grouped_rows)
        for row, running_total in zip(group, accumulate(n for *_, n in group))
    ]
    assert_rows(with_running_totals(df, "name", desc("rank"), ["n"]), expected)


def test_max_row_per_key(spark, grouped_rows):
    df = create_local_dataframe(spark, grouped_rows, "name STRING, rank INT, n INT")
    assert_rows(
        max_row_per_key(df, ["name"], ["rank"]),
        [g[0] for g in group_by_key(grouped_rows)],
    )
