"""A Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, so a load writes to new subfolders and then commits by adding
a versioned entry to a transaction log (the ledger). The entry lists the data folders of every
table, and readers use only the latest entry. An interrupted load therefore has no visible effect
and is safe to retry. Committed files are never overwritten or deleted.

    <location>/_ledger/0000000002.json
    <location>/Puzzle/0000000002-<random>/part-....parquet
    <location>/Attendance/0000000002-<random>/_bucket=7/part-....parquet

Merge targets are partitioned by a hash bucket of one column, so a batch reads and rewrites only
the buckets that its values hash to. The bucket count is fixed at table creation. It comes from
`spark.starload.store.buckets` and defaults to the number of shuffle partitions.

Run one load at a time. A load fails on commit if another has committed since it began, but object
stores can't be relied on to detect simultaneous commits.
"""

import copy
import json
import uuid
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.errors import WarehouseError
from starload.operators.grouping import row_counts
from starload.operators.skew import skew_join, spread
from starload.storage.folder import Folder, TemporaryFolder
from starload.storage.scratch import materialize, new_location
from starload.storage.table import Table

BUCKETS_SETTING = "spark.starload.store.buckets"

_BUCKET = "_bucket"
_LEDGER_FORMAT = 2

Position = int | str | list | dict


def _entry_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class Snapshot:
    """A view of a store's tables as of one transaction log entry."""

    def __init__(self, spark: SparkSession, location: str, entry: dict):
        self.spark = spark
        self.location = location
        self._entry = entry

    def tables(self) -> list[Table]:
        return [
            Table(name, metadata["columns"], bucket_by=metadata["bucket_by"])
            for name, metadata in self._entry["tables"].items()
        ]

    def position(self, source: str) -> Position | None:
        """Return the last loaded position of `source`, or None if it has never been loaded."""
        return self._entry["positions"].get(source)

    def has_reached(self, source: str, position: int) -> bool:
        """Return whether a source with numbered batches is loaded at least up to `position`."""
        last_position = self.position(source)
        return last_position is not None and last_position >= position

    def is_unwritten(self, table: Table) -> bool:
        """Return whether the table has no data files, without running a Spark job."""
        return not self._folders(table)

    def read(self, table: Table, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the table, or only the given buckets. Later loads don't affect the result."""
        folders = self._folders(table)
        if buckets is not None:
            folders = [
                folder for folder in folders if _parse_bucket_id(folder) in buckets
            ]
        return self._read_folders(table, folders)

    def read_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the buckets that the `bucket_by` values in `df` hash to."""
        return self.read(table, self.touched_buckets(table, df))

    def bucket(self, table: Table, value: Column) -> Column:
        """Return the bucket ID expression for a value of the table's `bucket_by` column."""
        metadata = self._layout(table)
        typed_value = value.cast(metadata["columns"][metadata["bucket_by"]])
        return F.pmod(F.xxhash64(typed_value), F.lit(metadata["n_buckets"]))

    def by_bucket(self, table: Table, df: DataFrame) -> DataFrame:
        """Repartition by bucket, keeping each small bucket in one task and splitting large ones."""
        return spread(self._with_bucket(table, df), _BUCKET)

    def touched_buckets(self, table: Table, df: DataFrame) -> set[int]:
        """Return the bucket IDs for `df`, or an empty set (no job) if the table has no files."""
        if self.is_unwritten(table):
            return set()
        return set(
            df.agg(F.collect_set(self.bucket(table, F.col(table.bucket_by)))).first()[0]
        )

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def row_counts(self) -> DataFrame:
        """Return (name, n_rows) for every table."""
        return row_counts(
            self.spark, {table.name: self.read(table) for table in self.tables()}
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by aborted or superseded loads, for a retention job to delete."""
        unused = []
        for table in self.tables():
            root = f"{self.location}/{table.name}"
            in_use = {folder.partition("/")[0] for folder in self._folders(table)}
            unused += [
                f"{root}/{name}"
                for name in set(Folder(self.spark, root).names()) - in_use
            ]
        return sorted(unused)

    def _layout(self, table: Table) -> dict:
        """Return the table's metadata from the log, or initial metadata if it doesn't exist yet."""
        if metadata := self._entry["tables"].get(table.name):
            return metadata
        get_conf = self.spark.conf.get
        n_buckets = get_conf(BUCKETS_SETTING, None) or get_conf(
            "spark.sql.shuffle.partitions"
        )
        return {
            "columns": dict(table.columns),
            "bucket_by": table.bucket_by,
            "n_buckets": int(n_buckets) if table.bucket_by else None,
            "folders": [],
        }

    def _with_bucket(self, table: Table, df: DataFrame) -> DataFrame:
        return df.withColumn(_BUCKET, self.bucket(table, F.col(table.bucket_by)))

    def _folders(self, table: Table) -> list[str]:
        return self._layout(table)["folders"]

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        locations = (f"{self.location}/{table.name}/{folder}" for folder in folders)
        return self.spark.read.schema(table.schema).parquet(*locations)


class Load(Snapshot):
    """A transaction that reads its own writes. Other readers see them only after `commit`.

    `base` is the snapshot that the transaction started from.

    As a context manager, it commits on exit unless the block raises. Different tables may be
    written from different threads.
    """

    def __init__(self, base: Snapshot, log_folder: Folder, version: int):
        super().__init__(base.spark, base.location, copy.deepcopy(base._entry))
        self.number = version
        self.base = base
        self._ledger = log_folder

    def __enter__(self) -> "Load":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.commit()

    def commit(self) -> None:
        if self._entry != self.base._entry:
            self._ledger.publish(
                _entry_name(self.number), json.dumps(self._entry, indent=1)
            )

    def advance(self, source: str, position: Position) -> None:
        """Record the loaded position of `source`, to be committed atomically with its rows."""
        self._entry["positions"][source] = position

    def create(self, table: Table) -> None:
        """Create the table if it doesn't exist. Otherwise its schema and bucketing must match."""
        meta = self._entry["tables"].setdefault(table.name, self._layout(table))
        if meta["columns"] != dict(table.columns):
            raise WarehouseError(
                f"{table.name} is stored with other columns: {meta['columns']}"
            )
        if meta["bucket_by"] != table.bucket_by:
            raise WarehouseError(f"{table.name} is laid out for another kind of job")

    def append(
        self, table: Table, df: DataFrame, *, arranged: bool = False
    ) -> DataFrame:
        """Append rows, matching columns by name, and return them as read back from storage.

        Set `arranged` to skip the shuffle if `df` was already stored partitioned with `by_bucket`.
        """
        parent = f"{self.location}/{table.name}"
        return self._attach(
            table, self._write(table, df, parent, self._new_folder(), arranged)
        )

    def append_if(
        self, table: Table, df: DataFrame, should_append: Callable[[], bool]
    ) -> DataFrame | None:
        """Write rows to staging, then move them into the table only if `should_append()` is true.

        This lets a single job both write a batch and validate it through an `Observation`.
        """
        staging = TemporaryFolder(self.spark, f"{self.location}/_staging")
        name = self._new_folder()
        try:
            folders = self._write(table, df, staging.location, name)
            if not should_append():
                return None
            staging.hand_over(name, f"{self.location}/{table.name}/{name}")
            return self._attach(table, folders)
        finally:
            staging.remove()

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table."""
        self._folders(table).clear()

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace all rows in the table and return the new ones as read back from storage."""
        self.truncate(table)
        return self.append(table, df)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete rows that match `keys` on all of its columns, which must include `bucket_by`."""
        target = self._take_buckets(table, keys)
        if target is not None:
            remaining = skew_join(
                target, keys, keys.columns, "left_anti", salt_by=target.columns
            )
            self.append(table, remaining)

    def merge(
        self, table: Table, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the affected buckets by applying `merge_fn` to their existing and new rows.

        If a key has only one row, `merge_fn` must return that row unchanged.
        """
        df = table.conform(df)
        if not self.is_unwritten(table):
            df = materialize(df)
            if (existing_df := self._take_buckets(table, df)) is not None:
                df = existing_df.unionByName(df)
        self.append(table, merge_fn(df))

    def upsert(
        self, table: Table, df: DataFrame, aggregations: Mapping[str, Column]
    ) -> None:
        """Keep one row per key, its other columns aggregated over the stored and the new rows."""
        agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
        self.merge(
            table,
            df,
            lambda union_df: union_df.groupBy(*table.identity).agg(*agg_exprs),
        )

    def _new_folder(self) -> str:
        return f"{self.number:010d}-{uuid.uuid4().hex}"

    def _attach(self, table: Table, folders: list[str]) -> DataFrame:
        self._folders(table).extend(folders)
        return self._read_folders(table, folders)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        parent: str,
        name: str,
        arranged: bool = False,
    ) -> list[str]:
        """Write `df` to `<parent>/<name>` and return its data folders, relative to `parent`."""
        self.create(table)
        df = table.conform(df)
        location = f"{parent}/{name}"
        if not table.bucket_by:
            df.write.parquet(location)
            return [name]
        df = self._with_bucket(table, df) if arranged else self.by_bucket(table, df)
        df.write.partitionBy(_BUCKET).parquet(location)
        written = sorted(Folder(self.spark, location).names())
        return [f"{name}/{bucket}" for bucket in written if bucket.startswith(_BUCKET)]

    def _take_buckets(self, table: Table, df: DataFrame) -> DataFrame | None:
        """Detach the buckets affected by `df` from the table and return their rows, if any."""
        affected = self.touched_buckets(table, df)
        folders = self._folders(table)
        detached = [
            folder for folder in folders if _parse_bucket_id(folder) in affected
        ]
        folders[:] = [
            folder for folder in folders if _parse_bucket_id(folder) not in affected
        ]
        return self._read_folders(table, detached) if detached else None


class Store:
    """A set of Parquet tables that share a root location and a transaction log."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._ledger = Folder(spark, f"{self.location}/_ledger")
        entries = [name for name in self._ledger.names() if name.endswith(".json")]
        self._newest_seen = max(
            (int(name.removesuffix(".json")) for name in entries), default=0
        )

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Store":
        """Create an empty store in the cluster's shared folder."""
        return cls(spark, new_location(spark, prefix))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return self._snapshot(self._newest())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> Load:
        version = self._newest()
        return Load(self._snapshot(version), self._ledger, version + 1)

    def create(self, *tables: Table) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        with self.begin() as load:
            for table in tables:
                load.create(table)

    def compact(self, table: Table) -> None:
        """Rewrite a table to compact the small files left by incremental loads."""
        with self.begin() as load:
            load.overwrite(table, load.read(table).hint("rebalance"))

    def _newest(self) -> int:
        version = self._newest_seen
        while self._ledger.has(_entry_name(version + 1)):
            version += 1
        self._newest_seen = version
        return version

    def _snapshot(self, version: int) -> Snapshot:
        entry = {"format": _LEDGER_FORMAT, "tables": {}, "positions": {}}
        if version:
            entry = json.loads(self._ledger.read(_entry_name(version)))
        if entry.get("format") != _LEDGER_FORMAT:
            raise WarehouseError(
                f"{self.location} has another version's layout; load it anew"
            )
        return Snapshot(self.spark, self.location, entry)
