"""Exactly-once writes to a relational database over JDBC.

Spark commits each partition separately, so a task retried after its commit inserts duplicates,
and an interrupted job leaves partitions missing. Every row is therefore tagged with its batch's
fingerprint and a slice number (a hash bucket within the batch). Reconciling each slice's row
count against the database identifies the slices that need to be written or rewritten.
"""

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.errors import SettingsError, WarehouseError
from starload.operators.constraints import check_batch
from starload.storage.scratch import is_local, materialize
from starload.storage.table import Table

URL_SETTING = "spark.starload.database.url"

_METADATA_COLUMNS = {"Delivery_id": "bigint", "Slice_no": "int"}
_N_SLICES = 256
_MAX_ATTEMPTS = 4
_DERBY_DROPPED = "08006"


class Database:
    """A JDBC database reachable from all executors, using `n_connections` per table for I/O."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        n_connections: int = 8,
    ):
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._n_connections = n_connections
        dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        self._quote = dialects.get(url).quoteIdentifier

    def create(self, table: Table) -> None:
        """Create the table if it doesn't exist, with key and required columns as NOT NULL.

        Strings map to the database's unbounded text type. Many databases can't index that type
        or don't compare it exactly, so keys are validated by `append` instead of being declared.
        An existing table keeps its rows and constraints, and gains the two metadata columns.
        """
        target_table = Table(table.name, {**table.columns, **_METADATA_COLUMNS})
        not_null_columns = (*table.key, *table.required, *_METADATA_COLUMNS)
        schema = StructType.fromDDL(target_table.schema)
        for field in schema:
            field.nullable = field.name not in not_null_columns
        self._write(table, self.spark.createDataFrame([], schema).limit(0), "ignore")
        existing_columns = self._select(self._quote(table.name)).columns
        if missing := [name for name in table.columns if name not in existing_columns]:
            raise WarehouseError(
                f"the database's table {table.name} lacks {', '.join(missing)}"
            )
        for name, dtype in _METADATA_COLUMNS.items():
            if name not in existing_columns:
                column_ddl = f"{self._quote(name)} {dtype}"
                self.execute(f"ALTER TABLE {self._quote(table.name)} ADD {column_ddl}")

    def read(self, table: Table) -> DataFrame:
        return self._read_tagged(table).select(*table.columns)

    def append(self, table: Table, df: DataFrame, *, alone: bool = False) -> bool:
        """Append rows by column name, or return False without writing if they violate constraints.

        Idempotent: retrying a batch writes only the rows an earlier attempt missed. If `alone` is
        set, raise `WarehouseError` when the table contains rows from outside this batch.
        """
        hashed_df = table.conform(df).selectExpr(
            "*", "xxhash64(to_json(struct(*))) AS row_hash"
        )
        slice_expr = f"int(pmod(row_hash, {_N_SLICES})) AS Slice_no"
        batch_df = materialize(hashed_df.selectExpr("*", slice_expr))
        batch_id, expected_counts = _fingerprint_batch(batch_df)
        existing_df = self._read_tagged(table).filter(
            ~F.col("Delivery_id").eqNullSafe(batch_id)
        )
        if alone and not existing_df.isEmpty():
            raise WarehouseError(
                f"the database's table {table.name} already holds other rows"
            )
        if not check_batch(batch_df, table, existing_df).first().accepted:
            return False
        tagged_df = batch_df.drop("row_hash").selectExpr(
            "*", f"{batch_id}L AS Delivery_id"
        )
        self._deliver(table, tagged_df, batch_id, expected_counts)
        return True

    def _deliver(
        self,
        table: Table,
        tagged_df: DataFrame,
        batch_id: int,
        expected_counts: dict[int, int],
    ) -> None:
        slice_col = self._quote("Slice_no")
        from_sql = f"FROM {self._quote(table.name)} WHERE {self._quote('Delivery_id')} = {batch_id}"
        count_sql = f"(SELECT {slice_col}, COUNT(*) AS n {from_sql} GROUP BY {slice_col}) slices"
        for _ in range(_MAX_ATTEMPTS):
            actual_counts = dict(self._select(count_sql).collect())
            mismatched = [
                i for i, n in expected_counts.items() if actual_counts.get(i) != n
            ]
            if not mismatched:
                return
            if to_delete := [str(i) for i in mismatched if i in actual_counts]:
                self.execute(
                    f"DELETE {from_sql} AND {slice_col} IN ({', '.join(to_delete)})"
                )
            pending_df = tagged_df.filter(
                f"Slice_no IN ({', '.join(map(str, mismatched))})"
            )
            self._write(
                table, pending_df.repartition(self._n_connections, "Slice_no"), "append"
            )
        raise RuntimeError(
            f"{table.name} isn't confirmed whole after {_MAX_ATTEMPTS} attempts"
        )

    def execute(self, statement: str) -> None:
        """Execute a single SQL statement that returns no rows."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _select(self, relation: str) -> DataFrame:
        return self.spark.read.jdbc(self._url, relation, properties=self._properties)

    def _read_tagged(self, table: Table) -> DataFrame:
        return self.spark.read.jdbc(
            self._url,
            self._quote(table.name),
            column="Slice_no",
            lowerBound=0,
            upperBound=_N_SLICES,
            numPartitions=self._n_connections,
            properties={"fetchsize": "1000", **self._properties},
        )

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        df.write.jdbc(self._url, self._quote(table.name), mode, self._properties)


def _fingerprint_batch(batch_df: DataFrame) -> tuple[int, dict[int, int]]:
    """Return an order-independent fingerprint of the batch and the row count of each slice."""
    agg_exprs = F.expr("count(*)"), F.expr("sum(CAST(row_hash AS decimal(20)))")
    slice_stats = sorted(
        map(tuple, batch_df.groupBy("Slice_no").agg(*agg_exprs).collect())
    )
    digest = hashlib.blake2b(repr(slice_stats).encode(), digest_size=7).digest()
    return int.from_bytes(digest), {
        slice_no: n_rows for slice_no, n_rows, _ in slice_stats
    }


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty embedded in-memory Derby database and drop it on exit."""
    if not is_local(spark):
        raise SettingsError(
            f"executors can't reach an embedded database; set {URL_SETTING}"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:starload-{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby signals a successful drop by throwing an exception.
            if error.java_exception.getSQLState() != _DERBY_DROPPED:
                raise


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database set in the session config, falling back to an embedded one."""
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
    else:
        with embedded_database(spark) as database:
            yield database
