"""Table definitions: schema, constraints and storage layout."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's columns and Spark types, primary key and other non-nullable columns.

    `scope` lists the columns that split the table into logical partitions, such as one per feed.
    Keys only need to be unique within a partition, and each partition is validated independently.

    `bucket_by` is the column used to hash-partition the table into bucket folders. A batch then
    reads and rewrites only the buckets that its values hash to.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    scope: tuple[str, ...] = ()
    bucket_by: str | None = None

    @property
    def identity(self) -> list[str]:
        """The scope and key columns, which uniquely identify a row if the table has a key."""
        return [*self.scope, *self.key]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def tagged(self, extra_columns: Mapping[str, str]) -> "Table":
        """Return a copy with the given columns prepended and the constraints unchanged."""
        return replace(self, columns={**extra_columns, **self.columns})

    def scoped(self, scope: Mapping[str, str]) -> "Table":
        """Return a copy with the given columns prepended and set as its scope."""
        return replace(self.tagged(scope), scope=tuple(scope))

    def bucketed(self, column: str) -> "Table":
        """Return a copy bucketed by the given column."""
        return replace(self, bucket_by=column)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, built so that the optimizer can eliminate joins with it."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
