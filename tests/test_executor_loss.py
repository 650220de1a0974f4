"""Check that multi-pass jobs return the same results after executor loss between passes."""

import pytest

from tests.comparing import assert_matches_sql
from tests.test_jobs_match_sql import SQL_BY_JOB
from topicsieve.plans.catalog import JOBS


@pytest.fixture
def losses(spark, monkeypatch) -> list:
    """Simulate executor loss by dropping cached blocks and shuffle output after each checkpoint."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_drop_executor_data(df):
        checkpointed_df = original_checkpoint(df)
        for rdd_id in list(spark._jsc.getPersistentRDDs().keySet().toArray()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        checkpointed_dfs.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_drop_executor_data)
    return checkpointed_dfs


@pytest.mark.parametrize(
    "name", ["semi_supervised_em", "self_training", "class_ranking_quality"]
)
def test_results_are_unchanged_after_executor_loss(spark, odd_dir, losses, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), SQL_BY_JOB[name], odd_dir)
    assert len(losses) > 1
