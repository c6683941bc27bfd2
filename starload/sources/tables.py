"""The Parquet input tables. Each is `<data_dir>/<name>.parquet`, a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starload.errors import MissingColumnsError, SourceError
from starload.storage.folder import Folder

INPUT_SCHEMAS = {
    # Parsed exports of a single feed. row_id is the file order, and export_no is the first export
    # that contained the row.
    "results": (
        "row_id bigint, export_no int, competition_id string, event_id string, "
        "round_type_id string, person_id string, person_country_id string, best int, average int, "
        "value1 int, value2 int, value3 int, value4 int, value5 int"
    ),
    "competitions": (
        "row_id bigint, export_no int, competition_id string, competition_name string, "
        "city_name string, country_id string, start_year int, start_month int, start_day int, "
        "information string"
    ),
    "persons": (
        "row_id bigint, export_no int, person_id string, subid int, person_name string, "
        "country_id string, gender string"
    ),
    "countries": "row_id bigint, country_id string, continent_id string, country_name string",
    "continents": "row_id bigint, continent_id string, continent_name string",
    "puzzle_events": "row_id bigint, event_id string, event_name string, value_format string",
    # JSON lookup files stored alongside the job.
    "lookup_files": "file_name string, body string",
    # Landing tables for multiple feeds. IDs inside their files are scoped to a single feed.
    "index_pages": (
        "page_id bigint, feed string, fetched_at timestamp_ntz, base_url string, html string"
    ),
    "export_archives": (
        "archive_id bigint, feed string, url string, landed_at timestamp_ntz, payload binary"
    ),
    "export_files": "file_id bigint, feed string, export_no int, file_name string, body string",
    "load_history": (
        "entry_id bigint, feed string, recorded_at timestamp_ntz, used_version string, "
        "source_table string, n_lines bigint"
    ),
}


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def append_to_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Append rows to an input table stored as a folder, matching columns by name."""
    aligned_df = df.to(StructType.fromDDL(INPUT_SCHEMAS[name]))
    aligned_df.write.mode("append").parquet(_table_path(data_dir, name))


def require_columns(
    spark: SparkSession, data_dir: str, name: str, required: list[str]
) -> None:
    """Raise if the stored table lacks a column, which the declared schema would read as all null."""
    if not has_table(spark, data_dir, name):
        raise SourceError(f"{_table_path(data_dir, name)} doesn't exist")
    stored = {
        column.lower()
        for column in spark.read.parquet(_table_path(data_dir, name)).columns
    }
    missing = [column for column in required if column.lower() not in stored]
    if missing:
        raise MissingColumnsError(_table_path(data_dir, name), missing)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = 256 * 1024**3,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # A streaming path must be a folder or a glob; the braces turn a single file name into a glob.
    pattern = _table_path(data_dir, f"{{{name}}}")
    # By default, Spark skips files that arrive with a timestamp more than a week old.
    options = {"maxBytesPerTrigger": max_bytes_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name]).options(**options).parquet(pattern)
    )
