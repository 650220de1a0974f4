"""Tests for the versioned table store."""

import random
from datetime import date

import pytest

from tests.comparing import assert_rows
from topicsieve.operators.lookup import estimate_size
from topicsieve.sources import store as store_module
from topicsieve.sources.store import Store, Table
from topicsieve.sources.tables import create_local_dataframe

PRICES_TABLE = Table("prices", "item INT, price INT", ("item",))
LOG_TABLE = Table("log", "item INT", ("item",), append_only=True)


def make_changes(spark, rows: list[tuple]) -> dict:
    changes_df = create_local_dataframe(
        spark, rows, "item INT, price INT, deleted BOOLEAN"
    )
    return {PRICES_TABLE: changes_df, LOG_TABLE: changes_df}


def test_new_store_has_empty_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.version == 0 and store.read(PRICES_TABLE).dtypes == [
        ("item", "int"),
        ("price", "int"),
    ]
    assert store.read(PRICES_TABLE).isEmpty()


def test_every_version_matches_expected_snapshot_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "SEGMENTS_PER_MERGE", 2)
    rng = random.Random(0)
    store = Store(spark, str(tmp_path))
    snapshots = [{}]
    for _ in range(9):
        rows = [
            (item, rng.randrange(100), rng.random() < 0.3)
            for item in rng.sample(range(8), 4)
        ]
        store.commit(make_changes(spark, rows))
        updated = snapshots[-1] | {
            item: None if deleted else price for item, price, deleted in rows
        }
        snapshots.append(
            {item: price for item, price in updated.items() if price is not None}
        )
        assert (
            len(store.folders(PRICES_TABLE))
            == len(store.folders(LOG_TABLE))
            == store.version.bit_count()
        )
    for version, snapshot in enumerate(snapshots):
        assert_rows(
            Store(spark, str(tmp_path), version).read(PRICES_TABLE), snapshot.items()
        )
    assert store.read(LOG_TABLE).count() == 36
    lookup_keys = estimate_size(spark.range(4).selectExpr("int(id) AS item"))
    assert_rows(
        store.read(PRICES_TABLE, lookup_keys),
        [row for row in snapshots[-1].items() if row[0] < 4],
    )


def test_compacts_date_partitioned_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "SEGMENTS_PER_MERGE", 2)
    table = Table("sales", "n INT, day DATE", ("day",), day="day")
    store = Store(spark, str(tmp_path))
    days = [date(2024, 3, day) for day in (4, 5, 6)]
    for n in range(2):
        rows = [(n, day) for day in days[n : n + 2]]
        store.commit({table: create_local_dataframe(spark, rows, table.schema)})
    assert len(store.folders(table)) == 1
    assert_rows(store.read(table), zip([0, 1, 1], days))


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path, fail_once):
    Store(spark, str(tmp_path)).commit(
        make_changes(spark, [(1, 10, False)]), note="first"
    )
    fail_once(1)
    with pytest.raises(OSError, match="made-up"):
        Store(spark, str(tmp_path)).commit(
            make_changes(spark, [(1, 99, False)]), note="lost"
        )
    store = Store(spark, str(tmp_path))
    store.commit(make_changes(spark, [(2, 20, False)]))
    assert store.properties == {"note": "first"} and store.read(LOG_TABLE).count() == 2
    assert_rows(store.read(PRICES_TABLE), [(1, 10), (2, 20)])


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    writer.commit(make_changes(spark, [(1, 10, False)]))
    with pytest.raises(FileExistsError):
        stale_writer.commit(make_changes(spark, [(1, 99, False)]))
    assert_rows(Store(spark, str(tmp_path)).read(PRICES_TABLE), [(1, 10)])
