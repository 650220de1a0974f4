"""Write and read WARC 1.1 archives compressed with a Zstandard dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame containing
the dictionary, then one frame per record, which allows random access to any record. Small records
still compress well because the dictionary holds their common headers and markup.

Tasks stream archives directly to the output folder and return the location of each record. Spark
commits those rows as the folder's *index*, and a success marker is written last. Readers rely only
on the index, so they reject incomplete writes, ignore orphan files from failed tasks, and read
archives of any size by byte range. The folder must also be accessible to Arrow: a mounted
filesystem, HDFS, S3, GCS or Azure.
"""

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicsieve.llm.dictionaries import train_dictionary
from topicsieve.llm.frames import bounded_sample, store, sanitize_text
from topicsieve.operators.lookup import lookup, salted_join, estimate_size
from topicsieve.sources.folders import (
    exists,
    publish_note,
    qualified_uri,
    require_path_absent,
)

EXTENSION = ".warc.zst"
INDEX_FOLDER = "index"
FINISHED_MARKER = "_FINISHED"
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 * 2**10
SEGMENT_BYTES = 512

# Compressed bytes per range read, per task, and per chunk when scanning without an index.
RANGE_BYTES = 2**20
TASK_BYTES = 32 * 2**20
SCAN_PIECE_BYTES = 2**14

BATCH_BYTES = 2 * 2**20

# Constants defined by the WARC and Zstandard specifications.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER = "<II"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "archive STRING, offset BIGINT, length BIGINT, page_id BIGINT, url STRING"
_RECORDS = (
    "archive STRING, record_id STRING, record_type STRING, page_id BIGINT, url STRING, "
    "refers_to_record STRING, payload BINARY"
)


class IncompleteArchivesError(ValueError):
    """Raised when an archive folder has no committed index."""


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 256 * 2**20,
    dictionary_records: int = 2000,
    dictionary_sample_bytes: int = 16 * 2**20,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as archives in ``folder``, which must not exist.

    Payloads of at least 100 bytes are deduplicated: the page with the smallest id is written as a
    response and the others as revisits of it. A null ``html`` becomes an empty payload, and
    payloads are never truncated. A null ``url`` becomes ``about:blank``; unsafe characters are
    percent-encoded. A page with a null id is written without one and is never a revisit target.
    Duplicate rows produce identical records. Other columns are ignored, and empty input produces
    no archives.

    Args:
        captured_at: The capture timestamp of the records. Defaults to the current time.
        archive_bytes: The compressed size at which to roll over to a new archive.
        dictionary_records: The maximum number of complete records used to train the dictionary.
            If there are too few to train on, the archives are written without a dictionary.
        dictionary_sample_bytes: The maximum total size of the sampled payloads and URLs.
    """
    spark = pages.sparkSession
    require_path_absent(spark, folder)
    captured_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select(
        col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))

    sample_pages = _sample_payloads(
        payloads, dictionary_records, dictionary_sample_bytes
    )
    sample_records = [_build_page_record(date, **page) for page in sample_pages]
    dictionary = train_dictionary(sample_records, DICTIONARY_BYTES, SEGMENT_BYTES)
    uri = qualified_uri(spark, folder)
    schema = _ddl_to_arrow_schema(_INDEX)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (compress, dict_frame), fs = _create_compressor(dictionary), _open_filesystem(
            uri, create=True
        )
        records = (
            (page, compress(_build_page_record(date, **page)))
            for page in _iter_rows(batches)
        )
        for file_number, first in enumerate(records):
            stem = f"part-{TaskContext.get().partitionId():05d}-{file_number:05d}"
            header = dict_frame + compress(
                _build_warcinfo_record(date, f"{uri}/{stem}")
            )
            temp_name = f".{stem}-{uuid.uuid4().hex}.open"
            hasher = hashlib.sha256()
            with fs.open_output_stream(temp_name, compression=None) as stream:
                stream.write(header)
                entries = _append_records(
                    stream, chain([first], records), archive_bytes, hasher.update
                )
                index = list(_to_record_batches(entries, schema))
            # Name the file by content hash so a retried task overwrites its identical archive.
            name = f"{stem}-{hasher.hexdigest()[:16]}{EXTENSION}"
            fs.move(temp_name, name)
            yield from (
                batch.set_column(0, "archive", pa.repeat(name, len(batch)))
                for batch in index
            )

    _publish(
        _with_first_occurrence(payloads).mapInArrow(write_partition, _INDEX), folder
    )


def index_archives(spark: SparkSession, folder: str) -> None:
    """Build the missing index for a folder of complete archives, scanning each archive once."""
    uri = qualified_uri(spark, folder)
    schema = _ddl_to_arrow_schema(_INDEX)

    def iter_entries(name: str) -> Iterator[dict]:
        with _open_filesystem(uri).open_input_file(name) as archive:
            for offset, length, content in _scan_archive(name, archive):
                if record := _parse_record(name, content):
                    yield record | {"offset": offset, "length": length}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_rows(batches):
            yield from _to_record_batches(
                iter_entries(unquote(file["file_name"])), schema
            )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(folder)
    )
    _publish(
        files.select("_metadata.file_name").mapInArrow(scan_partition, _INDEX), folder
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``archive``, compressed ``offset``/``length``, ``page_id`` and ``url``.

    Raises:
        IncompleteArchivesError: If the folder is missing or its write did not complete.
    """
    if not exists(spark, f"{folder}/{FINISHED_MARKER}"):
        raise IncompleteArchivesError(f"{folder} holds no finished index of archives")
    return spark.read.schema(_INDEX).parquet(f"{folder}/{INDEX_FOLDER}")


def read_warc(
    spark: SparkSession, folder: str, wanted: Column | str = "true"
) -> DataFrame:
    """Read the response and revisit records whose :func:`read_index` rows match ``wanted``.

    Only the byte ranges containing those records are read. A corrupt or missing archive fails the
    job. Duplicate records are preserved, and a committed folder with no archives returns no rows.

    Returns:
        ``archive``, ``record_id``, ``record_type``, ``page_id``, ``url``, a revisit's
        ``refers_to_record``, and the ``payload``, which is empty for a revisit.
    """
    index = read_index(spark, folder).where(wanted)
    uri = qualified_uri(spark, folder)
    schema = _ddl_to_arrow_schema(_RECORDS)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = _open_filesystem(uri)
        records = (
            record for row in _iter_rows(batches) for record in _read_range(fs, **row)
        )
        yield from _to_record_batches(records, schema)

    n_bytes = index.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // TASK_BYTES)
    return (
        index.withColumn("range_no", expr(f"offset DIV {RANGE_BYTES}"))
        .repartition(n_tasks, "archive", "range_no")
        .groupBy("archive", "range_no")
        .agg(sort_array(collect_list(array("offset", "length"))).alias("frames"))
        .drop("range_no")
        .mapInArrow(read_partition, _RECORDS)
    )


def describe_payloads(records: DataFrame) -> DataFrame:
    """Compute payload sizes and digests for :func:`read_warc` records, resolving revisits.

    Every input record produces a row, including duplicates, and empty input returns no rows. A
    revisit whose response is not in the input gets nulls.

    Returns:
        ``page_id``, ``payload_bytes``, the SHA-256 ``payload_digest``, ``record_type`` and the
        ``page_id`` that a revisit ``refers_to``.
    """
    stat_cols = {
        "payload_bytes": octet_length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    stats = store(records.withColumns(stat_cols).drop("payload", "archive", "url"))
    responses = stats.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *stat_cols
    )
    revisits = stats.where("record_type = 'revisit'").drop(*stat_cols)
    revisits = salted_join(
        revisits, originals.distinct(), ["refers_to_record"], "record_id"
    )
    combined = revisits.unionByName(responses, allowMissingColumns=True)
    return combined.select("page_id", *stat_cols, "record_type", "refers_to")


def _sample_payloads(
    payloads: DataFrame, max_records: int, max_bytes: int
) -> list[dict]:
    """Sample complete pages in hash order, skipping any that exceed the remaining byte budget."""
    keyed = payloads.withColumn("key", xxhash64("page_id", "url", "payload"))
    sizes = keyed.selectExpr("key", "octet_length(payload) + octet_length(url)")
    sample_keys = []
    for key, n_bytes in dict(
        bounded_sample(sizes, "key", max_records).collect()
    ).items():
        if n_bytes <= max_bytes:
            sample_keys.append(f"{key}L")
            max_bytes -= n_bytes
    pages = keyed.where(f"key IN ({', '.join(sample_keys) or 'NULL'})").dropDuplicates(
        ["key"]
    )
    return pages.toArrow().sort_by("key").drop_columns("key").to_pylist()


def _publish(index: DataFrame, folder: str) -> None:
    index.write.parquet(f"{folder}/{INDEX_FOLDER}")
    publish_note(index.sparkSession, f"{folder}/{FINISHED_MARKER}", "")


def _open_filesystem(uri: str, create: bool = False) -> FileSystem:
    """Return a filesystem rooted at ``uri``, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    if create:
        fs.create_dir(path)
    return SubTreeFileSystem(path, fs)


def _with_first_occurrence(payloads: DataFrame) -> DataFrame:
    """Add ``first_id`` and ``first_url`` to duplicate payloads large enough to deduplicate."""
    first_page = F.min(when(isnotnull("page_id"), F.struct("page_id", "url")))
    duplicates = (
        payloads.where(octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(first_page.alias("first"), count("*").alias("n_pages"))
        .where("n_pages > 1")
        .selectExpr("digest", "first.page_id AS first_id", "first.url AS first_url")
    )
    return lookup(payloads, estimate_size(store(duplicates)), ["digest"])


def _create_compressor(
    dictionary: bytes | None,
) -> tuple[Callable[[bytes], bytes], bytes]:
    """Return a record compression function and the dictionary frame that must start an archive."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_checksum=True
    ).compress
    if not dictionary:
        return compress, b""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        compress,
        struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed)) + compressed,
    )


def _append_records(
    stream: pa.NativeFile,
    records: Iterable[tuple],
    n_bytes: int,
    on_write: Callable[[bytes], None],
) -> Iterator[dict]:
    """Write record frames until the archive reaches ``n_bytes``, yielding their index entries."""
    for page, frame in records:
        location = {"offset": stream.tell(), "length": len(frame)}
        stream.write(frame)
        on_write(frame)
        yield {"page_id": page["page_id"], "url": _encode_uri(page["url"]), **location}
        if stream.tell() >= n_bytes:
            return


def _build_warcinfo_record(date: str, archive: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive} {date}').urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: topicsieve\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    first_id: int | None = None,
    first_url: str | None = None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    if first_id is None or first_id == page_id:
        return _serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(first_id, first_url, digest),
        "WARC-Refers-To-Target-URI": _encode_uri(first_url),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(fields | revisit_fields, http_header)


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _make_record_id(page_id: int | None, url: str, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, safe=punctuation) or "about:blank"


def _read_range(
    fs: FileSystem, archive: str, frames: list[list[int]]
) -> Iterator[dict]:
    """Yield the records at the sorted (offset, length) pairs, fetched in a single range read."""
    start, end = frames[0][0], sum(frames[-1])
    with fs.open_input_file(archive) as file:
        if file.size() < end:
            raise ValueError(f"{archive} ends in a damaged record")
        decompressor = _create_decompressor(file)
        content = memoryview(file.read_at(end - start, start))
    for offset, length in frames:
        try:
            record = decompressor.decompressobj().decompress(
                content[offset - start :][:length]
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"{archive} holds a damaged record") from error
        yield _parse_record(archive, record)


def _scan_archive(
    name: str, archive: pa.NativeFile
) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's offset, length and content.

    Input is fed in small chunks because the decompressor copies any data past the end of a frame.
    """
    decompressor = _create_decompressor(archive)
    offset = 0
    size = archive.size()
    buffer = b""
    while offset < size:
        frame = decompressor.decompressobj()
        parts = []
        start = offset
        while not frame.eof:
            buffer = buffer or memoryview(archive.read_at(RANGE_BYTES, offset))
            if not (chunk := buffer[:SCAN_PIECE_BYTES]):
                raise ValueError(f"{name} ends in a damaged record")
            parts.append(frame.decompress(chunk))
            n_consumed = len(chunk) - len(frame.unused_data)
            offset = offset + n_consumed
            buffer = buffer[n_consumed:]
        if record := b"".join(parts):
            yield start, offset - start, record


def _create_decompressor(archive: pa.NativeFile) -> zstandard.ZstdDecompressor:
    header = archive.read_at(struct.calcsize(SKIPPABLE_HEADER), 0)
    magic, size = struct.unpack(SKIPPABLE_HEADER, header)
    if magic != DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    dictionary = archive.read_at(size, len(header))
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _parse_record(archive: str, record: bytes) -> dict | None:
    """Parse a response or revisit record into a row. Return None for other record types."""
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in parts}
    if not version.startswith("WARC/") or fields.get("content-length") != str(
        len(body) - 4
    ):
        raise ValueError(f"{archive} holds a damaged record")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    return {
        "archive": archive,
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": body[:-4].partition(b"\r\n\r\n")[2],
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting small slices to avoid holding a batch in memory twice."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches, flushing each at roughly ``BATCH_BYTES``."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += 512 + len(row.get("payload", b""))
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))
