"""Versioned Parquet tables with atomic multi-table commits.

Jobs that update stored results need two things that plain Parquet lacks: atomic updates across
tables, and incremental writes of only the changed rows. Each commit therefore adds one new segment
per table, then publishes a manifest that lists the active segments::

    root/predictions/segment=00000001-5f2c.../part-....parquet
    root/predictions/segment=00000002-91ab.../part-....parquet
    root/_versions/00000002.json

A job that fails before publishing its manifest leaves only orphaned segments, which readers ignore.
Files are never overwritten or deleted, so every version stays readable. Concurrent writers are not
supported.

Tiered compaction keeps a long-running stream from accumulating thousands of active segments: every
8th commit merges the previous seven, every 64th also merges the seven compacted segments before
those, and so on. Read and write amplification both grow logarithmically with the number of commits.
Compacted segments are sorted by key to enable data skipping on dates and keys.
"""

import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, substring_index
from pyspark.sql.types import StructType

from topicsieve.operators.lookup import SizedFrame, filter_by_keys
from topicsieve.sources.folders import list_names, publish_note, read_text_file
from topicsieve.sources.tables import create_local_dataframe

SEGMENTS_PER_MERGE = 8


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        name: The table's directory name.
        schema: The schema as a DDL string.
        key: The primary key columns.
        append_only: Whether the table is insert-only. Otherwise rows are upserted by key, and a row
            with ``deleted`` set to true is a tombstone that deletes its key.
        day: The date column to partition by. A key must always stay in the same partition.
        whole_days: Whether a commit overwrites entire date partitions. If so, the ``days`` property
            maps each active date to the version that wrote it, and segments are never compacted.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    append_only: bool = False
    day: str | None = None
    whole_days: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    @property
    def stored_schema(self) -> str:
        """The on-disk schema, which includes the ``deleted`` flag unless the table is append-only."""
        return self.schema if self.append_only else f"{self.schema}, deleted BOOLEAN"


class Store:
    """A snapshot of the tables under ``root`` at ``version``, defaulting to the latest.

    Attributes:
        version: The number of commits so far; 0 if nothing has been committed.
        properties: Small JSON metadata values committed along with the tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark, self.root = spark, root
        if version is None:
            names = [
                n for n in list_names(spark, f"{root}/_versions") if n.endswith(".json")
            ]
            version = int(names[-1].removesuffix(".json")) if names else 0
        manifest = (
            json.loads(read_text_file(spark, self._manifest_path(version)))
            if version
            else {}
        )
        self.version: int = version
        self.properties: dict = manifest.get("properties", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def folders(self, table: Table) -> list[str]:
        """Return the paths of a table's active segments, oldest first."""
        return [
            self._folder(table, segment) for segment in self._entry(table)["segments"]
        ]

    def read(
        self, table: Table, keys: SizedFrame | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read the current rows of a table.

        Args:
            keys: If given, return only rows that match one of these on the shared key columns.
            within: A predicate on the key or date column. It is pushed down to the scan, which
                prunes other date partitions and skips other key ranges.
        """
        df = (
            self.history(table) if within is None else self.history(table).where(within)
        )
        if table.whole_days:
            day_versions = self.properties.get("days", {})
            active_partitions = (
                ", ".join(f"'{day} {version}'" for day, version in day_versions.items())
                or "NULL"
            )
            df = df.where(f"concat({table.day}, ' ', version) IN ({active_partitions})")
        if keys is not None:
            df = filter_by_keys(
                df, keys, [key for key in table.key if key in keys.frame.columns]
            )
        if not table.append_only:
            df = _get_latest_records(df, table) if len(self.folders(table)) > 1 else df
            df = df.where(~col("deleted"))
        return df.select(*table.columns)

    def history(self, table: Table, skip_segments: int = 0) -> DataFrame:
        """Read a table's committed rows, including superseded ones, with their ``version``."""
        schema = f"{table.stored_schema}, segment STRING"
        paths = self.folders(table)[skip_segments:]
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table.name}"
        )
        df = (
            reader.parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )
        version = substring_index("segment", "-", 1).cast("int")
        return df.withColumn("version", version).drop("segment")

    def commit(self, changes: Mapping[Table, DataFrame], **properties) -> None:
        """Write each table's changed rows in parallel, then publish the next version."""
        version = self.version + 1
        segment = f"{version:08d}-{uuid.uuid4().hex}"
        with ThreadPoolExecutor() as pool:
            futures = {
                table.name: pool.submit(
                    inheritable_thread_target(self.spark)(self._write),
                    table,
                    df,
                    segment,
                )
                for table, df in changes.items()
            }
        tables = self._tables | {
            name: future.result() for name, future in futures.items()
        }
        properties = self.properties | properties
        manifest = json.dumps({"properties": properties, "tables": tables}, indent=1)
        publish_note(self.spark, self._manifest_path(version), manifest)
        self.version, self.properties, self._tables = version, properties, tables

    def _write(self, table: Table, df: DataFrame, segment: str) -> dict:
        """Write one segment, compacting if due, and return the table's new manifest entry."""
        if not table.append_only and "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        schema = StructType.fromDDL(table.stored_schema)
        df = df.selectExpr(
            *[f"CAST({f.name} AS {f.dataType.simpleString()})" for f in schema]
        )

        existing = self._entry(table)["segments"]
        n_commits = self._entry(table)["commits"] + 1
        retained = (
            existing
            if table.whole_days
            else existing[: len(existing) - _num_segments_to_merge(n_commits)]
        )
        partition_cols = [table.day] if table.day else []
        if retained != existing:
            new_df = df.withColumn("version", lit(self.version + 1))
            df = self.history(table, skip_segments=len(retained)).unionByName(new_df)
            if not table.append_only:
                # Keep tombstones while an older segment may still contain the deleted row.
                df = _get_latest_records(df, table).where(
                    ~col("deleted") | bool(retained)
                )
            sort_cols = list(dict.fromkeys([*partition_cols, *table.key]))
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        elif table.day:
            df = df.hint("rebalance", table.day)
        df.select(*schema.names).write.partitionBy(*partition_cols).parquet(
            self._folder(table, segment)
        )
        return {"commits": n_commits, "segments": [*retained, segment]}

    def _entry(self, table: Table) -> dict:
        return self._tables.get(table.name, {"commits": 0, "segments": []})

    def _folder(self, table: Table, segment: str) -> str:
        return f"{self.root}/{table.name}/segment={segment}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"


def _num_segments_to_merge(commit_number: int) -> int:
    """Return how many of a table's latest segments the given commit compacts into its new one."""
    quotient, remainder = divmod(commit_number, SEGMENTS_PER_MERGE)
    return 0 if remainder else SEGMENTS_PER_MERGE - 1 + _num_segments_to_merge(quotient)


def _get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    """Return the latest record for each key.

    A key has at most one row per segment, so each window partition is small.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(desc("version"))
    )
    return df.withColumn("age", row_number).where(col("age") == 1)
