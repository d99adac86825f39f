"""Result tables stored as plain Parquet directories, readable by any tool and updated atomically.

Rows are written to a staging directory, which is then renamed into place. Replaced data is archived
under ``_replaced`` next to the table, never deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, struct
from pyspark.sql.types import StructType

from aerocohort.sources.files import SharedPath

# Marks a directory as fully written. Contains the schema, a version ID and the writer's note.
MARKER_FILE = "_table.json"


class AtomicCommit:
    """An all-or-nothing commit of staged paths under a common root.

    The commit takes effect once its manifest of paths is written. If the subsequent renames are
    interrupted, they are completed the next time one of its tables is opened.
    """

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark, self.root = spark, root
        self.version = uuid.uuid4().hex[:12]
        self.draft = f"{root}/_drafts/{self.version}"
        self.places: list[str] = []
        self._pending = SharedPath(spark, f"{root}/_drafts/{name}.pending")

    def publish(self) -> None:
        """Write the manifest and move the staged paths to their destinations."""
        self.finish()
        self._pending.create_text(json.dumps([self.version, self.places]))
        self.finish()

    def finish(self) -> None:
        """Complete any pending renames from a published commit with this name."""
        if not self._pending.exists():
            return
        version, rel_paths = json.loads(self._pending.read_text())
        for rel_path in rel_paths:
            staged = SharedPath(self.spark, f"{self.root}/_drafts/{version}/{rel_path}")
            target = SharedPath(self.spark, f"{self.root}/{rel_path}")
            if staged.exists():
                if target.exists():
                    target.move_to(f"{self.root}/_replaced/{version}/{rel_path}")
                staged.move_to(f"{self.root}/{rel_path}")
        self._pending.move_to(f"{self.root}/_drafts/{version}/published.json")


class StoredTable:
    """A table with atomic full and partition overwrites. An interrupted write leaves it unchanged.

    Tables that share a parent directory and ``group`` can be overwritten in a single commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        group: str = "",
    ) -> None:
        self.spark, self.path = spark, path
        self.partition_by = list(partition_by)
        self.uri = SharedPath(spark, path).uri()
        self._root, _, self._name = self.uri.rpartition("/")
        self._group = group or self._name

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._marker())

    def version(self) -> str | None:
        """Return the table's version ID, which changes on every full overwrite."""
        return self._marker().get("version")

    def note(self) -> str | None:
        """Return the writer's note from the table metadata."""
        return self._marker().get("note")

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame is valid until they are overwritten."""
        if not (marker := self._marker()):
            raise FileNotFoundError(f"No finished table at {self.path}")
        return self._read_files(StructType.fromJson(marker["schema"]))

    def new_commit(self) -> AtomicCommit:
        """Create an empty commit for this table's group."""
        return AtomicCommit(self.spark, self._root, self._group)

    def draft(
        self, commit: AtomicCommit, rows: DataFrame, note: str = "", **options: int
    ) -> None:
        """Stage rows to overwrite the table when the commit is published."""
        if not self.exists() and SharedPath(self.spark, self.path).children():
            raise FileExistsError(
                f"{self.path} holds files, but no table of this library"
            )
        self._write_files(rows, f"{commit.draft}/{self._name}", **options)
        _mark(rows, f"{commit.draft}/{self._name}", commit.version, note)
        commit.places.append(self._name)

    def draft_addition(self, commit: AtomicCommit, rows: DataFrame) -> None:
        """Stage rows to be appended as new files when the commit is published."""
        self._write_files(rows, f"{commit.draft}/{self._name}")
        files = SharedPath(self.spark, f"{commit.draft}/{self._name}").files()
        commit.places += [
            f"{self._name}/{file}" for file in files if not file.startswith("_")
        ]

    def replace(self, rows: DataFrame, note: str = "", **options: int) -> None:
        """Overwrite the table. ``rows`` may be derived from its current contents."""
        commit = self.new_commit()
        self.draft(commit, rows, note, **options)
        commit.publish()

    def replace_partitions(self, rows: DataFrame, values: Iterable[int]) -> None:
        """Overwrite only the partitions in ``values``, emptying any that have no new rows."""
        (column,), values, commit = self.partition_by, list(values), self.new_commit()
        self._write_files(
            rows.filter(col(column).isin(values)), f"{commit.draft}/{self._name}"
        )
        commit.places += [f"{self._name}/{column}={value}" for value in values]
        for rel_path in commit.places:
            SharedPath(self.spark, f"{commit.draft}/{rel_path}").make_folder()
        commit.publish()

    def _write_files(self, rows: DataFrame, folder: str, **options: int) -> None:
        rows.write.options(**options).partitionBy(self.partition_by).parquet(folder)

    def _read_files(self, schema: StructType) -> DataFrame:
        return _read_parquet(self.spark, self.path, schema)

    def _marker(self) -> dict:
        self.new_commit().finish()
        return _read_marker(self.spark, self.path)


class BatchTable:
    """An append-only table with one ``batch=<number>`` partition per write, numbered from 0."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark, self.path = spark, path
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.holds(0)

    def holds(self, batch_id: int) -> bool:
        """Return whether the given batch has been committed."""
        return SharedPath(self.spark, self._folder(batch_id)).exists()

    def notes(self) -> list[str]:
        """Return the writer's note for each batch."""
        return [
            _read_marker(self.spark, self._folder(n))["note"]
            for n in range(self._batches())
        ]

    def add(self, rows: DataFrame, batch_id: int | None = None, note: str = "") -> None:
        """Append rows as ``batch_id`` (default: the next ID), unless that batch already exists."""
        batch_id = self._batches() if batch_id is None else batch_id
        if not self.holds(batch_id):
            version = uuid.uuid4().hex[:12]
            staging_dir = f"{self.path}/_drafts/{version}"
            rows.write.partitionBy(self.partition_by).parquet(staging_dir)
            _mark(rows, staging_dir, version, note)
            SharedPath(self.spark, staging_dir).move_to(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return self._with_batch().drop("batch")

    def _with_batch(self) -> DataFrame:
        if not (marker := _read_marker(self.spark, self._folder(0))):
            raise FileNotFoundError(f"No finished table at {self.path}")
        schema = StructType.fromJson(marker["schema"]).add("batch", "long")
        return _read_parquet(self.spark, self.path, schema)

    def _batches(self) -> int:
        names = SharedPath(self.spark, self.path).children()
        return sum(name.startswith("batch=") for name in names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class KeyedTable(BatchTable):
    """A merge-on-read table of upserts. Each batch must have at most one row per key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Return the latest row for each key. Key filters are pushed down to the file scan."""
        df = self._with_batch()
        value_cols = [name for name in df.columns if name not in (*self.key, "batch")]
        latest = df.groupBy(*self.key).agg(
            max_by(struct(*value_cols), "batch").alias("newest")
        )
        return latest.select(*self.key, "newest.*")


class TotalsTable(BatchTable):
    """A table of per-batch partial aggregates that are merged by key on read.

    ``totals`` maps each column to its aggregate function: ``sum``, ``min`` or ``max``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        totals: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, partition_by)
        self.key = list(key)
        self.totals = totals

    def add(self, rows: DataFrame, batch_id: int | None = None, note: str = "") -> None:
        """Aggregate the rows by key and append the result without reading existing data."""
        super().add(self._totalled(rows), batch_id, note)

    def read(self) -> DataFrame:
        """Return the aggregates for each key. Key filters are pushed down to the file scan."""
        return self._totalled(super().read())

    def _totalled(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (
            expr(f"{func}({name}) AS {name}") for name, func in self.totals.items()
        )
        return rows.groupBy(*self.key).agg(*agg_exprs)


def _mark(rows: DataFrame, folder: str, version: str, note: str) -> None:
    marker = {"schema": rows.schema.jsonValue(), "version": version, "note": note}
    SharedPath(rows.sparkSession, f"{folder}/{MARKER_FILE}").create_text(
        json.dumps(marker)
    )


def _read_marker(spark: SparkSession, folder: str) -> dict:
    marker_file = SharedPath(spark, f"{folder}/{MARKER_FILE}")
    return json.loads(marker_file.read_text()) if marker_file.exists() else {}


def _read_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(folder)
    return df.selectExpr(*(f"`{name}`" for name in schema.names))
