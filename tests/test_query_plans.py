"""Check the physical plan properties that jobs need to scale on a large cluster."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import explode

import topicsieve
from tests.comparing import assert_rows
from topicsieve import predict
from topicsieve.functions.labels import NEWS_CLASSES, class_count_increments
from topicsieve.operators.explanations import explain_predictions, token_evidence
from topicsieve.operators.lookup import (
    BUDGET_SETTING,
    select_hot_rows,
    build_key_range_filter,
    estimate_size,
)
from topicsieve.operators.model import select_training_documents
from topicsieve.operators.scoring import build_weight_table, score
from topicsieve.operators.sketches import estimate_vocabulary_sizes
from topicsieve.operators.tally import sum_token_counts
from topicsieve.plans.catalog import JOBS
from topicsieve.sources import folders
from topicsieve.sources.tables import read_table, repartition_if_small


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def docs(spark, odd_dir):
    return read_table(spark, odd_dir, "train_docs")


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_training_tokenizes_once_and_preaggregates_before_single_shuffle(
    spark, odd_dir, docs, plan_of
):
    corpus_df = docs.join(read_table(spark, odd_dir, "train_labels"), "doc_id")
    tokens_df = topicsieve.Tokenizer().occurrences(
        select_training_documents(corpus_df, NEWS_CLASSES), True
    )
    plan = plan_of(
        sum_token_counts(tokens_df, class_count_increments(len(NEWS_CLASSES)))
    )
    assert plan.count("regexp_replace") == 1 and count_nodes(plan, "Exchange") == 1
    assert (
        "partial_sum" in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_scoring_shuffles_once_by_doc_id_without_python_udfs(
    small_model, docs, plan_of
):
    plan = plan_of(predict(small_model, docs.drop("source")))
    assert plan.count("regexp_replace") == 1 and "Python" not in plan
    assert count_nodes(plan, "Exchange") == 1 and "hashpartitioning(doc_id" in plan


@pytest.mark.parametrize("job", [predict, token_evidence, explain_predictions])
def test_text_is_scanned_tokenized_and_joined_once_over_broadcast_budget(
    configure, monkeypatch, small_model, docs, plan_of, job
):
    configure(BUDGET_SETTING, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = []
    original_write = folders.write_table
    original_take = type(docs).take

    def capture_plan(action):
        return lambda df, arg: plans.append(plan_of(df)) or action(df, arg)

    monkeypatch.setattr(folders, "write_table", capture_plan(original_write))
    monkeypatch.setattr(type(docs), "take", capture_plan(original_take))
    plan = plan_of(job(small_model, docs)) + "".join(plans)
    assert count_nodes(plan, "SortMergeJoin") == 1
    assert plan.count("train_docs.parquet") == plan.count("regexp_replace") == 1


@pytest.mark.parametrize("budget", [0, 600, 1200])
def test_scores_are_unchanged_over_broadcast_budget(
    configure, small_model, docs, budget
):
    expected_df = score(small_model, docs).select(
        "doc_id", "n_tokens", "n_known", explode("scores")
    )
    configure(BUDGET_SETTING, budget)
    hot_df = select_hot_rows(build_weight_table(small_model))
    assert (budget > 0) <= estimate_size(hot_df.drop("is_hot")).n_bytes <= budget
    actual_df = score(small_model, docs).select(
        "doc_id", "n_tokens", "n_known", explode("scores")
    )
    assert_rows(actual_df, expected_df.collect())


def test_key_range_filter_is_pushed_down_to_scan(spark, configure, docs, plan_of):
    configure("spark.sql.maxMetadataStringLength", 1000)
    keys_df = spark.sql(
        "VALUES -9223372036854775808L, 5L, 7L, 9223372036854775807L t(doc_id)"
    )
    plan = plan_of(docs.where(build_key_range_filter(keys_df, "doc_id")))
    assert "And(GreaterThanOrEqual(doc_id,5),LessThanOrEqual(doc_id,7))" in plan
    assert keys_df.where(build_key_range_filter(keys_df, "doc_id")).count() == 4


@pytest.mark.parametrize(
    "job", ["cross_validate", "leave_source_out_accuracy", "predict_topic_path"]
)
def test_training_text_is_scanned_once(spark, odd_dir, monkeypatch, plan_of, job):
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    plans.append(plan_of(JOBS[job](spark, odd_dir)))
    assert sum(plan.count("train_docs.parquet") for plan in plans) == 1


def test_vocabulary_estimates_use_only_fixed_width_aggregates(
    small_model, docs, plan_of
):
    plan = plan_of(estimate_vocabulary_sizes(docs, small_model.tokenizer))
    assert "ObjectHashAggregate" not in plan and "Sort" not in plan


def test_bag_of_words_avoids_shuffle_and_sorts_each_document_once(
    small_model, docs, plan_of
):
    plan = plan_of(small_model.tokenizer.bags(docs))
    assert count_nodes(plan, "Exchange") == 0 and plan.count("sort_array") == 1


def test_large_corpus_is_not_repartitioned(docs):
    assert repartition_if_small(docs, n_bytes=10**12) is docs


def test_only_lookup_module_uses_broadcast_hints():
    sources = {
        path.name: path.read_text()
        for path in Path(topicsieve.__path__[0]).rglob("*.py")
    }
    assert [name for name, text in sources.items() if "F.broadcast(" in text] == [
        "lookup.py"
    ]


def test_materialize_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(folders, "runs_on_one_machine", lambda _: False)
    monkeypatch.setattr(folders, "CHECKPOINT_SETTING", "spark.topicsieve.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors"):
        folders.materialize(spark.range(1))
