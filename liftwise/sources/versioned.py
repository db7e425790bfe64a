"""Versioned output folders with atomic multi-table commits.

Each run writes to its own subfolder and then publishes a small manifest listing the folders of
all current tables. Readers use the latest manifest. A run that fails partway therefore leaves
the previous version intact, and no run deletes another run's files:

    <root>/_versions/00000002.json
    <root>/00000002-9f1c03aa/<table>/part-...
"""

import json
import re
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from liftwise.sources.csv_files import read_csv, write_csv
from liftwise.sources.files import Folder

_MANIFESTS = "_versions"
_RUN_FOLDER = re.compile(r"[0-9]{8}-[0-9a-f]{8}")

# Every 8th version compacts the folders of the last 8, every 64th those of the last 64, and so on.
# A row is thus rewritten at most four times, and a table gains one folder per 4,096 versions.
COMPACTION_SPANS = (8, 64, 512, 4096)


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])


def _run_of(folder: str) -> str:
    return folder.partition("/")[0]


@dataclass(frozen=True)
class _TableMetadata:
    format: str
    schema: dict
    # Maps each data folder to an upper bound on its row timestamps, or None if unknown.
    folders: dict[str, str | None]

    def folders_since(self, since: datetime | None) -> dict[str, str | None]:
        return {
            folder: until
            for folder, until in self.folders.items()
            if since is None or until is None or datetime.fromisoformat(until) >= since
        }


@dataclass
class Version:
    """A snapshot of all tables. Version 0 is the empty state before the first run."""

    spark: SparkSession
    root: str
    number: int = 0
    batches: list[str] = field(default_factory=list)
    watermarks: dict[str, str] = field(default_factory=dict)
    tables: dict[str, _TableMetadata] = field(default_factory=dict)

    def paths(self, name: str, since: datetime | None = None) -> list[str]:
        """Return a table's folder paths, pruning those known to end before `since`."""
        if name not in self.tables:
            raise FileNotFoundError(f"no table {name!r} is published in {self.root}")
        return [
            f"{self.root}/{folder}" for folder in self.tables[name].folders_since(since)
        ]

    def read(
        self, name: str, *, like: DataFrame | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with the schema of `like`."""
        if name not in self.tables and like is not None:
            return self._empty(like.schema)
        return self._scan(name, self.paths(name, since))

    def watermark(self, name: str) -> datetime | None:
        """Return the time before which the named input was complete as of this version."""
        return (
            datetime.fromisoformat(self.watermarks[name])
            if name in self.watermarks
            else None
        )

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if not paths:
            return self._empty(schema)
        if table.format == "csv":
            return read_csv(self.spark, paths, schema)
        return self.spark.read.schema(schema).format(table.format).load(paths)

    def _empty(self, schema: StructType) -> DataFrame:
        columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.spark.range(0).select(*columns).limit(0)


class Draft(Version):
    """The next, unpublished version, initialized with all tables of the current one."""

    def __init__(self, base: Version):
        super().__init__(
            base.spark,
            base.root,
            base.number + 1,
            list(base.batches),
            dict(base.watermarks),
            dict(base.tables),
        )
        self.run_folder = f"{self.number:08d}-{uuid.uuid4().hex[:8]}"
        self.written: list[str] = []

    def replace(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Overwrite a table with `df` and return it, read back from storage."""
        return self._write(name, df, format, f"{self.run_folder}/{name}")

    def append(
        self, name: str, df: DataFrame, until: datetime | None = None
    ) -> DataFrame:
        """Append rows, none newer than `until`, and return only those, read back from storage."""
        folders = self._folders(name)
        appended = self.replace(name, df)
        folders[f"{self.run_folder}/{name}"] = until.isoformat() if until else None
        self.tables[name] = _TableMetadata("parquet", df.schema.jsonValue(), folders)
        return appended

    def split(
        self,
        df: DataFrame,
        target_table: Column,
        columns: Mapping[str, Sequence[str]],
        append_to: Collection[str] = (),
    ) -> None:
        """Write several tables in one pass over `df`.

        `target_table` gives each row's destination, and `columns` lists the columns of each table.
        Tables in `append_to` are appended to; the others are overwritten.
        """
        folder = f"{self.run_folder}/{'-'.join(columns)}"
        path = f"{self.root}/{folder}"
        # The files share one schema. Columns not in a row's target table are stored as null.
        tables_by_column = {
            c: [name for name in columns if c in columns[name]] for c in df.columns
        }
        values = [
            when(col("table").isin(tables_by_column[c]), col(c)).alias(c)
            for c in tables_by_column
        ]
        routed = df.withColumn("table", target_table).select("table", *values)
        routed.write.partitionBy("table").parquet(path)
        partitions = Folder(self.spark, path).names()
        for name, table_columns in columns.items():
            folders = self._folders(name) if name in append_to else {}
            if f"table={name}" in partitions:
                folders[f"{folder}/table={name}"] = None
                self.written.append(f"{folder}/table={name}")
            self.tables[name] = _TableMetadata(
                "parquet", df.select(*table_columns).schema.jsonValue(), folders
            )

    def compact(
        self, name: str, combine: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the recent folders of an appended table when due, applying `combine` if given."""
        span = max(
            (span for span in COMPACTION_SPANS if self.number % span == 0), default=0
        )
        folders = self._folders(name)
        recent = [
            folder for folder in folders if _parse_version(folder) > self.number - span
        ]
        if len(recent) > 1:
            df = self._scan(name, [f"{self.root}/{folder}" for folder in recent])
            compacted_folder = f"{self.run_folder}/{name}-compacted"
            upper_bounds = list(map(folders.pop, recent))
            df = combine(df) if combine else df.hint("rebalance")
            self._write(name, df, "parquet", compacted_folder)
            folders[compacted_folder] = max(upper_bounds) if all(upper_bounds) else None
            self.tables[name] = _TableMetadata(
                "parquet", df.schema.jsonValue(), folders
            )

    def expire(self, name: str, before: datetime | None) -> DataFrame | None:
        """Drop folders that end before the cutoff from a table's metadata and return their rows."""
        if name not in self.tables:
            return None
        table = self.tables[name]
        self.tables[name] = _TableMetadata(
            table.format, table.schema, table.folders_since(before)
        )
        retained = self.tables[name].folders
        expired = [
            f"{self.root}/{folder}"
            for folder in table.folders
            if folder not in retained
        ]
        return self._scan(name, expired) if expired else None

    def advance_watermark(self, name: str, timestamp: datetime) -> None:
        """Advance the named input's watermark to `timestamp`. It never moves backward."""
        self.watermarks[name] = max(
            timestamp, self.watermark(name) or timestamp
        ).isoformat()

    def publish(self) -> None:
        """Commit this as the current version. Fails if another writer took its number first."""
        manifest = {
            "batches": self.batches,
            "watermarks": self.watermarks,
            "tables": {name: asdict(table) for name, table in self.tables.items()},
        }
        Folder(self.spark, f"{self.root}/{_MANIFESTS}").create_text(
            f"{self.number:08d}.json", json.dumps(manifest), f"{self.run_folder}.draft"
        )

    def _folders(self, name: str) -> dict[str, str | None]:
        return dict(self.tables[name].folders) if name in self.tables else {}

    def _write(self, name: str, df: DataFrame, format: str, folder: str) -> DataFrame:
        if format == "csv":
            write_csv(df, f"{self.root}/{folder}")
        else:
            df.write.format(format).save(f"{self.root}/{folder}")
        self.tables[name] = _TableMetadata(
            format, df.schema.jsonValue(), {folder: None}
        )
        self.written.append(folder)
        return self.read(name)


class VersionedFolder:
    """A folder of versioned tables supporting a single writer and concurrent readers.

    A long-running writer sets `keep_versions` to retain only that many of the versions published
    by this instance. The files it wrote for older versions are deleted once unreferenced.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._keep_versions = keep_versions
        self._own_versions: deque[Draft] = deque()
        self._own_folders: set[str] = set()

    def current(self) -> Version:
        """Return the latest published version."""
        manifests = Folder(self.spark, f"{self.root}/{_MANIFESTS}")
        latest_file = manifests.last_name("*.json")
        if latest_file is None:
            return Version(self.spark, self.root)
        manifest = json.loads(manifests.read_text(latest_file))
        return Version(
            self.spark,
            self.root,
            int(latest_file.removesuffix(".json")),
            manifest["batches"],
            manifest["watermarks"],
            {
                name: _TableMetadata(**table)
                for name, table in manifest["tables"].items()
            },
        )

    @contextmanager
    def next_version(self) -> Iterator[Draft]:
        """Yield a draft and publish it atomically if the block exits without error."""
        draft = Draft(self.current())
        yield draft
        self._publish(draft)

    def apply_once(self, batch_id: str, write_batch: Callable[[Draft], None]) -> bool:
        """Run `write_batch(draft)` and publish the result, unless `batch_id` is already applied.

        The batch id is recorded in the same manifest as its tables, so a retry after a failure can
        neither lose the batch nor apply it twice. Returns whether the batch was new.
        """
        draft = Draft(self.current())
        if batch_id in draft.batches:
            return False
        write_batch(draft)
        draft.batches.append(batch_id)
        self._publish(draft)
        return True

    def apply_in_order(
        self, batch_id: int, write_batch: Callable[[Draft], None]
    ) -> bool:
        """Like `apply_once`, for sequential batch ids from 0, tracked by version number alone."""
        draft = Draft(self.current())
        if batch_id + 1 < draft.number:
            return False
        if batch_id + 1 > draft.number:
            raise ValueError(f"{self.root} lacks the batches before number {batch_id}")
        write_batch(draft)
        self._publish(draft)
        return True

    def _publish(self, draft: Draft) -> None:
        draft.publish()
        if self._keep_versions is not None:
            self._own_versions.append(draft)
            self._own_folders.update(draft.written)
            if len(self._own_versions) > self._keep_versions:
                self._retire(self._own_versions.popleft())

    def _retire(self, version: Draft) -> None:
        """Delete a version's manifest and this writer's folders that no retained version uses."""
        tables = (
            table
            for retained in self._own_versions
            for table in retained.tables.values()
        )
        unused = self._own_folders.difference(*(table.folders for table in tables))
        self._own_folders -= unused
        empty_runs = {version.run_folder, *map(_run_of, unused)} - set(
            map(_run_of, self._own_folders)
        )
        files = Folder(self.spark, self.root)
        for entry in [f"{_MANIFESTS}/{version.number:08d}.json", *unused, *empty_runs]:
            files.remove(entry)

    def superseded(self) -> list[str]:
        """List the folders of earlier and failed runs that the current version does not reference.

        A cleanup job may delete them once no readers of older versions remain.
        """
        current = self.current()
        used = {
            tuple(f.split("/")[:2])
            for table in current.tables.values()
            for f in table.folders
        }
        return [
            f"{self.root}/{run}/{entry}"
            for run in Folder(self.spark, self.root).names()
            if _RUN_FOLDER.fullmatch(run) and _parse_version(run) <= current.number
            for entry in Folder(self.spark, f"{self.root}/{run}").names()
            if (run, entry) not in used
        ]
