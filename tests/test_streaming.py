"""Tests for the streaming jobs, using synthetic stories.

Each job processes three files, fails in its second micro-batch, and is restarted. The failure is
injected either before the batch is committed, or after the commit but before Spark checkpoints it.
"""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_rows
from tests.made_up import write_table
from tests.small_corpus import train_small_model
from topicsieve import ModelFolderError, load_model
from topicsieve.operators.lookup import BUDGET_SETTING
from topicsieve.sources.folders import list_names, shared_folder
from topicsieve.sources.store import Store
from topicsieve.sources.tables import SCHEMAS, create_local_dataframe
from topicsieve.streaming import labels, stories
from topicsieve.streaming.runner import Inbox

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def at(hours: float) -> datetime:
    return datetime(2024, 3, 4) + timedelta(hours=hours)


MARKETS_STORY = (1, "wire", at(9), at(9.1), "stocks rally Zap zap")
BLANK_STORY = (2, "wire", at(9), at(9.2), "the 42")
UNDATED_STORY = (3, None, None, at(10), "vote zap pow")
LATE_STORY = (4, "desk", at(9.99), at(30), "stocks rally Zap zap")
COMPANY_STORY = (5, "desk", at(31), at(31), "profit firm pow")
STORY_BATCHES = [
    [MARKETS_STORY, BLANK_STORY, MARKETS_STORY],
    [UNDATED_STORY, BLANK_STORY, COMPANY_STORY],
    [LATE_STORY, MARKETS_STORY],
]

ENTRY_BATCHES = [
    [
        (10, 1, at(12), at(12), "CCAT"),
        (11, 4, at(20), at(20), "MCAT"),
        (12, 3, at(12), at(12), "gcat,GCAT"),
        (13, 99, at(12), at(12), "ECAT"),
    ],
    [
        (14, 1, at(13), at(9.1 + 72), "MCAT"),
        (15, 5, at(40), at(40), "CCAT,ECAT"),
        (10, 1, at(12), at(12), "CCAT"),
    ],
    [
        (16, 1, at(11), at(50), "ECAT"),
        (17, 5, at(40), at(41), None),
        (18, 3, at(90), at(10 + 72.001), "ECAT"),
    ],
]


def write_feed_batches(
    folder: Path, feed_name: str, batches: list[list[tuple]]
) -> Inbox:
    for batch_index, rows in enumerate(batches):
        path = folder / feed_name / f"{batch_index}.parquet"
        write_table(path, feed_name, rows)
        os.utime(path, (batch_index + 1, batch_index + 1))
    return Inbox(str(folder / feed_name), files_per_batch=1)


@pytest.fixture
def story_inbox(tmp_path) -> Inbox:
    return write_feed_batches(tmp_path, "story_feed", STORY_BATCHES)


@pytest.fixture
def label_inbox(tmp_path) -> Inbox:
    return write_feed_batches(tmp_path, "label_feed", ENTRY_BATCHES)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(params=[False, True], ids=["before-commit", "after-commit"])
def run_with_failure(request, fail_once):
    def run(start_query, nth_commit: int = 2) -> None:
        fail_once(nth_commit, after_publishing=request.param)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_classifies_each_story_exactly_once(
    spark, small_model, story_inbox, output, run_with_failure
):
    run_with_failure(
        lambda: stories.classify_stories(spark, small_model, story_inbox, output)
    )
    store = Store(spark, output)
    assert_rows(
        store.read(stories.PREDICTIONS).drop("log_score", "received_on"),
        [
            (1, "wire", "MCAT"),
            (3, None, "GCAT"),
            (4, "desk", "MCAT"),
            (5, "desk", "CCAT"),
        ],
    )
    assert_rows(store.read(stories.SKIPPED), [(2, "wire", MONDAY)])


def test_counts_late_stories_by_event_time(
    spark, configure, small_model, story_inbox, output, run_with_failure
):
    configure(BUDGET_SETTING, 700)
    run_with_failure(
        lambda: stories.count_classes_by_hour(spark, small_model, story_inbox, output)
    )
    assert_rows(
        Store(spark, output).read(stories.HOURLY_COUNTS),
        [
            (MONDAY, 9, "MCAT", 2, 8),
            (MONDAY, 10, "GCAT", 1, 3),
            (TUESDAY, 7, "CCAT", 1, 3),
        ],
    )


def test_new_word_counts_accumulate_across_batches(
    spark, small_model, story_inbox, output, run_with_failure
):
    run_with_failure(
        lambda: stories.watch_new_words(spark, small_model, story_inbox, output)
    )
    assert_rows(
        Store(spark, output).read(stories.WATCH_LIST), [("zap", 3, 5, MONDAY, TUESDAY)]
    )


def test_training_applies_label_corrections_and_retractions(
    spark, small_model, label_inbox, output, run_with_failure
):
    stories_df = create_local_dataframe(
        spark, sum(STORY_BATCHES, []), SCHEMAS["story_feed"]
    )
    run_with_failure(
        lambda: labels.train_continuously(
            stories_df, label_inbox, output, tokenizer=small_model.tokenizer
        ),
        nth_commit=3,
    )
    training_rows = [
        (MARKETS_STORY[4], "MCAT"),
        (LATE_STORY[4], "MCAT"),
        (UNDATED_STORY[4], "ECAT"),
    ]
    expected = train_small_model(spark, training_rows).word_counts().collect()
    assert_rows(load_model(spark, output).word_counts(), expected)
    with pytest.raises(ModelFolderError, match="another stop list"):
        labels.train_continuously(stories_df, label_inbox, output)


def test_monitor_updates_accuracy_and_buffers_unmatched_labels(
    spark, small_model, story_inbox, label_inbox, output, run_with_failure
):
    run_with_failure(
        lambda: labels.monitor_accuracy(
            spark, small_model, story_inbox, label_inbox, output
        )
    )
    assert_rows(
        labels.daily_accuracy(spark, output),
        [(MONDAY, 2, 2, 2, 1.0), (TUESDAY, 2, 1, 1, 1.0)],
    )
    assert_rows(
        Store(spark, output, version=1).read(labels.DAILY_ACCURACY_COUNTS),
        [(MONDAY, 1, 0, 1)],
    )
    assert_rows(
        Store(spark, output).read(labels.PENDING_LABEL_ENTRIES)[["entry_id"]], [(13,)]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stories.classify_stories, stories.PREDICTIONS),
        (stories.count_classes_by_hour, stories.HOURLY_COUNTS),
        (stories.watch_new_words, stories.COUNTED_STORIES),
        (labels.monitor_accuracy, labels.EVALUATED_STORIES),
    ],
)
def test_batch_prunes_date_partitions_and_cleans_up_temp_data(
    spark, small_model, tmp_path, output, job, table
):
    daily_stories = [
        (day, "wire", None, at(24 * day), "stocks zap") for day in range(28)
    ]
    inboxes = [write_feed_batches(tmp_path, "story_feed", [daily_stories[:-1]])]
    if job is labels.monitor_accuracy:
        inboxes.append(write_feed_batches(tmp_path, "label_feed", [[]]))
    initial_temp_names = set(list_names(spark, shared_folder(spark)))
    job(spark, small_model, *inboxes, output).awaitTermination()

    # Corrupt the mid-month partitions so that the second batch fails if it reads them.
    backups = {
        path: path.read_bytes()
        for path in Path(output).glob("*/*/*=2024-03-1?/*.parquet")
    }
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    write_table(
        Path(inboxes[0].path, "late.parquet"),
        "story_feed",
        [daily_stories[0], daily_stories[-1]],
    )
    job(spark, small_model, *inboxes, output).awaitTermination()
    for path, content in backups.items():
        path.write_bytes(content)

    assert len(backups) >= 10 and Store(spark, output).history(table).count() == len(
        daily_stories
    )
    assert set(list_names(spark, shared_folder(spark))) <= initial_temp_names


def test_running_stream_picks_up_new_files(spark, small_model, tmp_path, output):
    inbox = write_feed_batches(tmp_path, "story_feed", [[MARKETS_STORY]])
    query = stories.classify_stories(
        spark, small_model, inbox, output, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_table(
            tmp_path / "next.parquet", "story_feed", [COMPANY_STORY, MARKETS_STORY]
        )
        (tmp_path / "next.parquet").rename(f"{inbox.path}/next.parquet")
        # Wait twice: a trigger that listed the folder before the file arrived can end the first wait.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        Store(spark, output).read(stories.PREDICTIONS)[["story_id"]], [(1,), (5,)]
    )
