"""Versioned Parquet tables with atomic multi-table commits.

Data files are immutable and never deleted. Each version is a small JSON manifest listing the paths
of every table. Creating the manifest publishes the version, so files written by an incomplete load
are never visible. A folder of plain ``<table>.parquet`` files is a warehouse at version 0.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from starloom.model import CONSTRAINTS, TABLES
from starloom.session import with_scaled_partitions
from starloom.sources.catalog import DEFAULT_SCHEMA, replace_views, validate_schema_name
from starloom.sources.files import (
    Files,
    repartition_small_input,
    literal_path,
    scanned_path,
)
from starloom.sources.scratch import create_scratch_folder

ROWS_PER_FILE = 20_000_000
CATALOG_SCHEMA_KEY = "catalog_schema"
# The widest tables benefit from stronger compression than the session default.
CODECS = {"star_rows": "zstd", "star_changes": "zstd"}


class ConcurrentLoadError(RuntimeError):
    """Another writer published first. Retrying the load builds on that writer's version."""


class MissingTableError(LookupError):
    """The requested table does not exist in this version."""


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry.

    ``paths`` are Parquet files or unpartitioned folders. ``constraints`` are informational only.
    """

    schema: str
    paths: list[str]
    constraints: list[str]


class Snapshot:
    """All tables as of one version. ``snapshot["fact_sale"]`` is a plain Parquet scan."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, StoredTable],
        notes: dict,
    ):
        self.spark = spark
        self.version = version
        self.tables = tables
        self.notes = notes
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(
                f"Version {self.version} of the warehouse has no {name}."
            )
        return self.scan(name, self.tables[name].paths)

    @property
    def is_complete(self) -> bool:
        """Whether all eleven model tables exist."""
        return all(table.name in self for table in TABLES)

    @property
    def paths(self) -> list[str]:
        """The data paths of the eleven model tables."""
        existing_tables = (
            self.tables[table.name] for table in TABLES if table.name in self
        )
        return [path for table in existing_tables for path in table.paths]

    def scan(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Read the given paths of a table. Scans are memoized so files are listed only once."""
        schema = self.tables[name].schema
        paths = sorted(map(literal_path, paths))
        if (schema, *paths) not in self._scans:
            rows = self.spark.read.schema(schema).parquet(*paths)
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            self._scans[schema, *paths] = rows if paths else rows.limit(0)
        return self._scans[schema, *paths]

    def has_files(self, name: str) -> bool:
        return name in self and bool(self.tables[name].paths)

    def spread(self, name: str) -> DataFrame:
        """Read a table for work that fans out or widens rows; see ``repartition_small_input``."""
        rows = self[name]
        return repartition_small_input(rows, self.tables[name].paths, rows.columns[0])

    def unshared(self, other: "Snapshot", name: str) -> DataFrame:
        """Read the files of a table that are in this snapshot but not in ``other``."""
        paths = set(self.tables[name].paths)
        other_paths = set(other.tables[name].paths)
        files = self._files(name, paths - other_paths)
        other_files = other._files(name, other_paths - paths)
        return self.scan(
            name, files - other_files if files & other_files else paths - other_paths
        )

    def _files(self, name: str, paths: set[str]) -> set[str]:
        files = (
            set(map(scanned_path, self.scan(name, paths).inputFiles()))
            if paths
            else set()
        )
        if not all(file in paths or dirname(file) in paths for file in files):
            raise ValueError(
                f"{name} has partition folders, so its files cannot be read singly."
            )
        return files

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in self.tables:
            self[name].createOrReplaceTempView(name)


class Draft(Snapshot):
    """The uncommitted next version. It reads its own writes; others see them after ``publish``.

    Different tables may be modified from different threads.
    """

    def __init__(self, warehouse: "Warehouse", base: Snapshot):
        super().__init__(
            base.spark, base.version + 1, dict(base.tables), dict(base.notes)
        )
        self.warehouse = warehouse

    def create(self, name: str, schema: str, constraints: Iterable[str] = ()) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, StoredTable(schema, [], list(constraints)))

    def create_like(self, name: str, rows: DataFrame) -> None:
        if name not in self:
            self.create(name, rows.schema.toDDL())

    def widen(self, name: str, rows: DataFrame) -> None:
        """Evolve a table's schema to match ``rows``. New columns read as null in older files."""
        self.tables[name] = replace(self.tables[name], schema=rows.schema.toDDL())

    def create_tables(self) -> None:
        for table in TABLES:
            constraints = (
                rule.declaration for rule in CONSTRAINTS if rule.table is table
            )
            self.create(table.name, table.schema, constraints)

    def replace(self, name: str, rows: DataFrame) -> None:
        self._write(name, rows, beside=[])

    def append(self, name: str, rows: DataFrame) -> None:
        self._write(name, rows, beside=self.tables[name].paths if name in self else [])

    def add_folder(self, name: str, folder: str) -> None:
        """Add a folder written by ``Warehouse.write_rows`` to a table."""
        self.tables[name] = replace(
            self.tables[name], paths=[*self.tables[name].paths, folder]
        )

    def swap(self, name: str, files: set[str], rows: DataFrame) -> None:
        """Replace the given data files of a table with ``rows``."""
        manifest_paths = set(self.tables[name].paths)
        affected_folders = manifest_paths & set(map(dirname, files))
        paths = manifest_paths - affected_folders | self._files(name, affected_folders)
        if not files <= paths:
            raise ValueError(f"{min(files - paths)} is not a file of {name}.")
        self._write(name, rows, beside=sorted(paths - files))

    def publish(self, summary: str, **notes) -> Snapshot:
        """Commit all changes atomically. Notes carry over to later versions until overwritten."""
        return self.warehouse.record(
            self.version, self.tables, self.notes | notes, summary
        )

    def _write(self, name: str, rows: DataFrame, beside: list[str]) -> None:
        self.create_like(name, rows)
        paths = [*beside, self.warehouse.write_rows(name, rows)]
        self.tables[name] = replace(self.tables[name], paths=paths)


class Warehouse:
    """The versioned tables under ``root``. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.storage = Files(spark)
        self.root = self.storage.absolute(root)

    def versions(self) -> list[int]:
        names = self.storage.names(f"{self.root}/versions")
        return [int(name.removesuffix(".json")) for name in names]

    def latest_version(self) -> int:
        return max(self.versions(), default=0)

    def at(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self.spark, 0, self._plain_tables(), {})
        if not self.storage.exists(path := self._version_path(version)):
            raise ValueError(f"{self.root} has no version {version}.")
        manifest = json.loads(self.storage.read(path))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, tables, manifest["notes"])

    def current(self) -> Snapshot:
        return self.at(self.latest_version())

    def begin(self) -> Draft:
        return Draft(self, self.current())

    def create_tables(self) -> Snapshot:
        """Create any of the eleven model tables that are missing and publish them empty."""
        draft = self.begin()
        if draft.is_complete:
            return self.current()
        draft.create_tables()
        return draft.publish("created the tables")

    def restore(self, version: int) -> Snapshot:
        """Roll back to ``version`` by republishing its tables as a new version."""
        target = self.at(version)
        current = self.current()
        summary = f"restored version {version}"
        notes = target.notes | {
            CATALOG_SCHEMA_KEY: current.notes.get(CATALOG_SCHEMA_KEY)
        }
        return self.record(current.version + 1, target.tables, notes, summary)

    def share(self, schema: str = DEFAULT_SCHEMA) -> Snapshot:
        """Expose the tables and the star as views in ``schema``, refreshed on every publish."""
        validate_schema_name(schema)
        draft = self.begin()
        draft.create_tables()
        return draft.publish(f"shared as {schema}", **{CATALOG_SCHEMA_KEY: schema})

    def fork(self, root: str | None = None) -> "Warehouse":
        """Shallow-clone the eleven model tables into a new warehouse, without copying data files.

        The clone is created in a scratch folder unless ``root`` is given.
        """
        clone = Warehouse(
            self.spark, root or create_scratch_folder(self.spark, "warehouse")
        )
        if root and clone.current().tables:
            raise FileExistsError(f"{clone.root} already holds a warehouse.")
        base = self.current()
        tables = {
            table.name: base.tables[table.name]
            for table in TABLES
            if table.name in base
        }
        clone.record(1, tables, {}, f"forked version {base.version} of {self.root}")
        return clone

    def write_rows(self, name: str, rows: DataFrame) -> str:
        """Write a table's rows to a new folder that no manifest references yet; return its path."""
        folder = f"{self.root}/data/{name}/{uuid.uuid4().hex}"
        rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            folder, compression=CODECS.get(name)
        )
        return folder

    def record(
        self, version: int, tables: dict[str, StoredTable], notes: dict, summary: str
    ) -> Snapshot:
        """Publish a version, raising ``ConcurrentLoadError`` if it already exists."""
        now = datetime.now(UTC).isoformat(timespec="seconds")
        notes = notes | {"summary": summary, "published_at": now}
        manifest = {
            "notes": notes,
            "tables": {name: asdict(t) for name, t in tables.items()},
        }
        try:
            self.storage.create(
                self._version_path(version), json.dumps(manifest, indent=1).encode()
            )
        except FileExistsError as error:
            raise ConcurrentLoadError(f"Version {version} already exists.") from error
        published = Snapshot(self.spark, version, dict(tables), notes)
        if notes.get(CATALOG_SCHEMA_KEY):
            empty_tables = {
                table.name: StoredTable(table.schema, [], []) for table in TABLES
            }
            replace_views(
                self.spark, notes[CATALOG_SCHEMA_KEY], empty_tables | published.tables
            )
        return published

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _plain_tables(self) -> dict[str, StoredTable]:
        file_names = self.storage.names(self.root)
        return {
            table.name: StoredTable(
                table.schema, [f"{self.root}/{table.name}.parquet"], []
            )
            for table in TABLES
            if f"{table.name}.parquet" in file_names
        }


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Return the current snapshot of a warehouse or a folder of plain Parquet files."""
    return Warehouse(spark, data_dir).current()


def open_tables_with_scaled_partitions(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open the current tables for full joins or aggregations; see ``with_scaled_partitions``."""
    snapshot = open_tables(spark, data_dir)
    return Snapshot(
        with_scaled_partitions(spark, snapshot.paths),
        snapshot.version,
        snapshot.tables,
        snapshot.notes,
    )
