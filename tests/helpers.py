"""Helpers for building small DataFrames and comparing rows."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starload.sources.tables import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, schema):
    """Build a table from tuples or dicts. `schema` is 'name type, ...' or an input table's name."""
    columns = [
        column.split() for column in INPUT_SCHEMAS.get(schema, schema).split(", ")
    ]
    names = [name for name, _ in columns]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in columns]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def to_multiset(rows):
    """Convert a DataFrame or tuples to a multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def evaluate(spark, function, *columns, dtype="string"):
    """Apply a column function to lists of values and return the results in input order."""
    names = [f"argument_{index}" for index in range(len(columns))]
    schema = ", ".join(["position int", *(f"{name} {dtype}" for name in names)])
    df = make_df(spark, zip(range(len(columns[0])), *columns), schema)
    # Without the shuffle, the optimizer would constant-fold the rows instead of running generated code.
    results = df.repartition(1).select("position", function(*names)).collect()
    return [value for _, value in sorted(results, key=lambda row: row[0])]


def read_input_rows(data_dir, table_name):
    """Read an input table as dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run DuckDB SQL over the input tables and return the column names and rows."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE TABLE {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = conn.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
