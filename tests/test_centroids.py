"""Tests that k-means centroids are not collected to the driver, using synthetic texts."""

import random
import re

import pytest

from tests.small_corpus import make_docs_df
from topicsieve import Tokenizer
from topicsieve.operators import clustering
from topicsieve.sources import folders
from topicsieve.sources.folders import exists, rolling_tables, task_reader
from topicsieve.sources.tables import create_local_dataframe

N_WORDS = 37


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    topics = ["flood", "strike", "summit"] * 40
    texts = [
        ["vote", *(f"{topic}{i}" for i in rng.sample(range(12), 6))] for topic in topics
    ]
    return make_docs_df(spark, list(map(" ".join, texts)))


@pytest.fixture
def collected(monkeypatch, docs) -> list[int]:
    """Record the row count of every Arrow table collected to the driver."""
    row_counts = []
    original_to_arrow = type(docs).toArrow

    def spy_to_arrow(df):
        row_counts.append(len(table := original_to_arrow(df)))
        return table

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    return row_counts


def test_clustering_collects_features_once_and_no_centroid_sums(docs, collected):
    assignments = clustering.cluster(Tokenizer().tokenize(docs), n_clusters=6).collect()
    pairs = {(row.cluster_no, row.doc_id % 3) for row in assignments}
    assert len(assignments) == 120 and len(pairs) == len(dict(pairs))
    assert sum(collected) <= N_WORDS


def test_rolling_tables_retains_only_latest_tables(spark):
    with rolling_tables(spark, keep=2) as store:
        files = [store(spark.range(i + 1)).inputFiles()[0] for i in range(3)]
        assert [exists(spark, file) for file in files] == [False, True, True]
    assert not any(exists(spark, file) for file in files)


def test_task_reader_embeds_table_when_arrow_cannot_open_files(spark, monkeypatch):
    df = spark.range(3)
    monkeypatch.setattr(
        type(df), "inputFiles", lambda _: ["made-up://store/part.parquet"]
    )
    assert task_reader(df, ["id"])().to_pydict() == {"id": [0, 1, 2]}


def test_discover_subtopics_collects_features_once_and_no_centroid_sums(
    small_model, docs, collected
):
    subtopics = clustering.discover_subtopics(small_model, docs).collect()
    assert sum(row.n_stories for row in subtopics) == 120 and sum(collected) <= N_WORDS


def test_discover_subtopics_keeps_features_in_shared_storage(
    small_model, docs, collected
):
    subtopics = clustering.discover_subtopics(small_model, docs).collect()
    assert sum(row.n_stories for row in subtopics) == 120 and collected == []


def test_discover_subtopics_does_not_broadcast_story_tables(
    small_model, docs, monkeypatch, capsys
):
    original_write_table = folders.write_table

    def explain_and_write(df, path, **options):
        df.explain()
        return original_write_table(df, path, **options)

    monkeypatch.setattr(folders, "write_table", explain_and_write)
    subtopics_df = clustering.discover_subtopics(small_model, docs)
    assert sum(row.n_stories for row in subtopics_df.collect()) == 120
    subtopics_df.explain()
    assert set(re.findall(r"(\w+Join) \[doc_id#", capsys.readouterr().out)) == {
        "ShuffledHashJoin"
    }


def test_groups_without_informative_features_do_not_affect_other_groups(spark):
    # Group 0 contains only duplicates, group 1 is empty, and group 2 has two subtopics.
    rng = random.Random(0)
    rows = [
        (n, 2, [f"{n % 2}-{w}" for w in rng.sample(range(9), 5)]) for n in range(100)
    ]
    rows += [(n, 0, ["vote"]) for n in range(100, 110)]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id BIGINT, group_no INT, tokens ARRAY<STRING>"
    )
    assignments = clustering.cluster(docs_df, n_clusters=4, n_groups=3).collect()
    pairs = {
        (row.cluster_no, row.doc_id % 2) for row in assignments if row.group_no == 2
    }
    assert len(assignments) == 110 and len(pairs) == len(dict(pairs))
    assert len({row.cluster_no for row in assignments if row.group_no == 0}) == 1
