"""Tests that WARC archives round-trip exactly and follow the published format."""

import hashlib
import shutil
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_rows
from tests.llm.texts import generate_text, add_conflicting_columns
from topicsieve.llm import warc
from topicsieve.llm.warc import (
    IncompleteArchivesError,
    describe_payloads,
    index_archives,
    read_index,
    read_warc,
    write_warc,
)
from topicsieve.operators.lookup import BUDGET_SETTING
from topicsieve.sources.tables import create_local_dataframe

PAGES = [
    (
        i,
        f"https://example.com/{i}",
        f"<nav>{generate_text(80)}</nav><p>é {generate_text(20, i)}</p>",
    )
    for i in range(600)
]


def make_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id BIGINT, url STRING, html STRING"
    ).repartition(2)


def decompress_frames(content: bytes, dictionary: zstandard.ZstdCompressionDict):
    """Decompress each frame independently, yielding its record and compressed size."""
    while content.startswith(zstandard.FRAME_HEADER):
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(content)
        assert zstandard.get_frame_parameters(content).dict_id == dictionary.dict_id()
        yield record, len(content) - len(decompressor.unused_data)
        content = decompressor.unused_data
    assert not content


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    output_dir = tmp_path / "warc"
    warc_date = datetime(2024, 3, 4, tzinfo=timezone.utc)
    write_warc(
        make_pages_df(spark, PAGES), str(output_dir), warc_date, archive_bytes=20_000
    )
    archives, frames = list(output_dir.glob("*.warc.zst")), []
    for content in (archive.read_bytes() for archive in archives):
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        warcinfo, *page_frames = decompress_frames(content[8 + size :], dictionary)
        assert magic == 0x184D2A5D and warcinfo[0].startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        frames += page_frames
    assert len(archives) > 2 and len(frames) == len(PAGES)
    assert all(
        b"\r\nWARC-Date: 2024-03-04T00:00:00Z\r\n" in record for record, _ in frames
    )
    size_without_dictionary = sum(
        len(zstandard.compress(record)) for record, _ in frames
    )
    assert sum(size for _, size in frames) < size_without_dictionary / 2
    records_df = read_warc(spark, str(output_dir))
    assert_rows(records_df.selectExpr("page_id", "url", "string(payload)"), PAGES)


@pytest.mark.parametrize("budget", ["0", "1000000"])
def test_revisit_records_and_edge_case_rows(spark, configure, tmp_path, budget):
    configure(BUDGET_SETTING, budget)
    # One synthetic payload mimics a WARC record, and one synthetic URL attempts header injection.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nP*M\x18\0\0\0\0"
    html_100_bytes = "é" * 50
    html_99_bytes = "x" * 99
    cases = [
        (7, "http://example.com/é\r\nWARC-Type: revisit", html_100_bytes, None),
        (7, "http://example.com/é\r\nWARC-Type: revisit", html_100_bytes, None),
        (8, None, html_100_bytes, 7),
        (None, "", html_100_bytes, 7),
        (1, "u", html_99_bytes, None),
        (2, "u", html_99_bytes, None),
        (3, "u", None, None),
        (4, "u", "", None),
        (-5, "u", fake_record, None),
        (6, "u", generate_text(500_000), None),
    ]
    pages_df = add_conflicting_columns(
        make_pages_df(spark, [case[:3] for case in cases]), "payload digest first_id"
    )
    write_warc(pages_df, f"{tmp_path}/warc")
    expected = []
    for page_id, _, html, first_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if first_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                first_id,
            )
        )
    assert_rows(describe_payloads(read_warc(spark, f"{tmp_path}/warc")), expected)


def test_empty_input_round_trips_and_existing_output_raises(spark, tmp_path):
    write_warc(make_pages_df(spark, []), f"{tmp_path}/warc")
    assert describe_payloads(read_warc(spark, f"{tmp_path}/warc")).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, PAGES), f"{tmp_path}/warc")


def test_truncated_archive_fails_the_job(spark, tmp_path):
    write_warc(make_pages_df(spark, PAGES[:1]), f"{tmp_path}/warc")
    assert read_warc(spark, f"{tmp_path}/warc").count() == 1
    (archive,) = (tmp_path / "warc").glob("*.warc.zst")
    # Deliberately truncate the archive to simulate corruption.
    archive.write_bytes(archive.read_bytes()[:-60])
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, f"{tmp_path}/warc").count()


def test_reading_incomplete_write_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "publish_note", lambda *_: None)
    write_warc(make_pages_df(spark, PAGES), f"{tmp_path}/warc")
    assert list(tmp_path.glob("warc/*.warc.zst"))
    for dir_name in ("warc", "missing"):
        with pytest.raises(IncompleteArchivesError):
            read_warc(spark, f"{tmp_path}/{dir_name}")


def test_rerun_tasks_do_not_duplicate_archives(spark, tmp_path, monkeypatch):
    original_publish = warc._publish
    monkeypatch.setattr(
        warc,
        "_publish",
        lambda index_df, dest: index_df.count() and original_publish(index_df, dest),
    )
    write_warc(make_pages_df(spark, PAGES), f"{tmp_path}/warc")
    indexed_archives = {
        row.archive for row in read_index(spark, f"{tmp_path}/warc").collect()
    }
    assert indexed_archives == {path.name for path in tmp_path.glob("warc/*.warc.zst")}


def test_single_archive_supports_range_reads_and_reindexing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "RANGE_BYTES", 5000)
    output_dir = tmp_path / "a wärc 1%"
    copy_dir = tmp_path / "copy"
    write_warc(make_pages_df(spark, PAGES).repartition(1), str(output_dir))
    (archive,) = output_dir.glob("*.warc.zst")
    assert (
        read_warc(spark, str(output_dir))
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    filtered_df = read_warc(spark, str(output_dir), "page_id % 100 = 7")
    assert_rows(
        filtered_df.selectExpr("page_id", "url", "string(payload)"), PAGES[7::100]
    )
    copy_dir.mkdir()
    shutil.copy(archive, copy_dir)
    index_archives(spark, str(copy_dir))
    assert_rows(
        read_index(spark, str(copy_dir)), read_index(spark, str(output_dir)).collect()
    )


def test_dictionary_is_trained_on_whole_records_within_byte_budget(
    spark, tmp_path, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        warc, "train_dictionary", lambda records, *_: samples.extend(records)
    )
    rows = [
        (i, "u", f"{generate_text(500_000 if i < 3 else 5000, i)}</html>")
        for i in range(30)
    ]
    write_warc(
        make_pages_df(spark, rows), f"{tmp_path}/warc", dictionary_sample_bytes=360_000
    )
    payloads = [record.split(b"\r\n\r\n")[2].decode() for record in samples]
    assert 320_000 < sum(map(len, payloads)) <= 360_000 and {*payloads} < {
        row[2] for row in rows
    }
