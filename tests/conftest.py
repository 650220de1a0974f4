"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.sql import SparkSession

from tests import made_up, small_corpus
from tests.comparing import Result
from topicsieve import Model, start_session
from topicsieve.operators.lookup import BUDGET_SETTING
from topicsieve.plans.catalog import JOBS
from topicsieve.sources import store

# Spark config overrides per dataset. The edge-case dataset exercises the code path for very large
# models, where no table is small enough to broadcast in full.
SPARK_CONF_BY_DATASET = {
    "news_dir": {},
    "odd_dir": {
        BUDGET_SETTING: "600",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "one_class_dir": {},
    "training_only_dir": {},
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # On tiny inputs, the optimizing JIT compiler costs more time than it saves.
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def news_dir() -> str:
    """Dataset of 2,000 news articles with their labels and feeds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small synthetic dataset of edge-case rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def one_class_dir(tmp_path_factory) -> str:
    """Edge-case dataset with a single training class."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("one-class"), made_up.make_single_class_tables()
    )


@pytest.fixture(scope="session")
def training_only_dir(tmp_path_factory) -> str:
    """Dataset with a tiny training corpus and otherwise empty tables."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("bare"), made_up.make_training_only_tables()
    )


@pytest.fixture(params=SPARK_CONF_BY_DATASET)
def folder(request) -> str:
    """Dataset fixture name, parametrized over all datasets."""
    return request.param


@pytest.fixture
def data_dir(request, folder) -> str:
    """Path to the current dataset."""
    return request.getfixturevalue(folder)


@pytest.fixture
def result(started_jobs, data_dir, folder, job) -> Result:
    """Output of the test's ``job`` on the current dataset."""
    return started_jobs[folder, job].result()


@pytest.fixture(scope="module")
def jobs_by_name() -> dict:
    """Mapping from ``job`` parameter values to job functions."""
    return JOBS


@pytest.fixture(scope="module")
def started_jobs(request, spark, jobs_by_name):
    """Run the jobs for a module's selected tests concurrently, as one job leaves most cores idle."""
    sessions = {name: spark.newSession() for name in SPARK_CONF_BY_DATASET}
    available_datasets = [
        name for name in sessions if name != "news_dir" or "TEST_DATA_DIR" in os.environ
    ]
    paths = {name: request.getfixturevalue(name) for name in available_datasets}
    for name, session in sessions.items():
        for key, value in SPARK_CONF_BY_DATASET[name].items():
            session.conf.set(key, value)

    def run_job(dataset: str, job: str) -> Result:
        return Result.of(jobs_by_name[job](sessions[dataset], paths[dataset]))

    cases = [
        (item.callspec.params["folder"], item.callspec.params["job"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(run_job, *case)
        for case in dict.fromkeys(cases)
        if case[0] in paths
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def small_model(spark) -> Model:
    """Model trained on the small corpus."""
    return small_corpus.train_small_model(spark)


@pytest.fixture
def files(tmp_path) -> dict[str, str]:
    """Paths to the small corpus, written as text files."""
    contents = {
        "train_docs": [text for text, _ in small_corpus.TRAIN_ROWS],
        "train_labels": [line for _, line in small_corpus.TRAIN_ROWS],
        "test_docs": [text for text, _ in small_corpus.TEST_ROWS],
        "stop_words": small_corpus.STOP_WORDS,
    }
    return {
        name: small_corpus.write(tmp_path / name, rows)
        for name, rows in contents.items()
    }


@pytest.fixture
def gold_file(tmp_path) -> str:
    """Path to the gold labels for the small corpus's test documents."""
    return small_corpus.write(
        tmp_path / "gold", (line for _, line in small_corpus.TEST_ROWS)
    )


@pytest.fixture
def fail_once(monkeypatch):
    """Inject a failure into the n-th next commit, just before or after its manifest is published."""

    def inject_failure(nth: int, after_publishing: bool = False) -> None:
        original_publish = store.publish_note
        call_counter = count(1)

        def failing_publish(*args) -> None:
            should_fail = next(call_counter) == nth
            if after_publishing or not should_fail:
                original_publish(*args)
            if should_fail:
                raise OSError("made-up failure")

        monkeypatch.setattr(store, "publish_note", failing_publish)

    return inject_failure
