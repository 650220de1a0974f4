"""Fixtures for sample texts and for inspecting the intermediate tables operators materialize."""

import pytest

from topicsieve.llm import frames, jobs


@pytest.fixture
def after_each_store(monkeypatch):
    """Register a callback that receives each materialized DataFrame and the resulting table."""

    def register_callback(callback) -> None:
        original_materialize = frames.materialize_as_table

        def materialize_with_callback(df):
            materialized_df = original_materialize(df)
            callback(df, materialized_df)
            return materialized_df

        monkeypatch.setattr(frames, "materialize_as_table", materialize_with_callback)

    return register_callback


@pytest.fixture
def assert_native(after_each_store):
    """Assert that a result and its intermediate tables use no Python UDFs or cross/nested-loop joins."""
    intermediate_dfs = []
    after_each_store(lambda df, _: intermediate_dfs.append(df))

    def check_plans(result_df) -> None:
        assert intermediate_dfs
        for df in (*intermediate_dfs, result_df):
            plan = df._jdf.queryExecution().executedPlan().toString()
            slow_operators = ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
            assert not [name for name in slow_operators if name in plan]

    return check_plans


@pytest.fixture(scope="session")
def texts(spark, news_dir) -> dict[int, str]:
    return dict(
        jobs.read(spark, news_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture
def losing_executors(spark, after_each_store):
    """Simulate losing all executors by dropping all shuffle output after each materialization."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    after_each_store(lambda *_: tracker.removeOutputsOnExecutor(spark_env.executorId()))
