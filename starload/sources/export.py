"""Read an export into six parsed tables from any supported delivery format."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.errors import SourceError
from starload.manifest import MANIFEST, Manifest
from starload.session import map_concurrently
from starload.sources.archives import (
    Opened,
    block_records,
    catalog_archives,
    open_archives,
    read_archive_files,
)
from starload.sources.lookups import dictionary
from starload.sources.tables import read_table, require_columns
from starload.sources.text import TextFiles

_ORDERED_TABLES = ("competitions", "puzzle_events", "countries", "continents")


@dataclass(frozen=True)
class Export:
    """The source tables with their required columns, plus the demonym lookup.

    The four dimension source tables also have row_id, which records their file order. No table is
    built from persons; if it is present, a load only counts its rows.

    If `scope` is set, the DataFrames hold multiple exports, keyed by those columns.
    """

    competitions: DataFrame
    puzzle_events: DataFrame
    countries: DataFrame
    continents: DataFrame
    results: DataFrame
    persons: DataFrame | None
    demonyms: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def of_records(
        cls,
        records: Sequence[DataFrame | None],
        demonyms: DataFrame,
        scope: tuple[str, ...] = (),
    ) -> "Export":
        """Build an export from six parsed files, using line_no as the row order."""
        tables = (df and df.withColumnRenamed("line_no", "row_id") for df in records)
        return cls(*tables, demonyms, scope)

    def source_tables(self) -> dict[str, DataFrame]:
        """Return the available tables, keyed by their published names."""
        tables = {
            table.name: getattr(self, name)
            for name, table in MANIFEST._asdict().items()
        }
        return {name: df for name, df in tables.items() if df is not None}

    def as_of(self, export_no: int) -> "Export":
        """Return the snapshot as of `export_no`. Tables must record each row's first export."""
        is_published = F.col("export_no") <= export_no
        return replace(
            self,
            competitions=self.competitions.filter(is_published),
            results=self.results.filter(is_published),
        )


def read_demonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary(read_table(spark, data_dir, "lookup_files"))


def read_parsed_export(
    spark: SparkSession, data_dir: str, demonyms: DataFrame | None = None
) -> Export:
    """Read the Parquet tables in `data_dir` that are needed to build the star schema."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in (*_ORDERED_TABLES, "results")
    }
    if demonyms is None:
        demonyms = read_demonyms(spark, data_dir)
    return Export(**tables, persons=None, demonyms=demonyms)


def read_checked_export(
    spark: SparkSession,
    data_dir: str,
    demonyms: DataFrame,
    manifest: Manifest = MANIFEST,
) -> Export:
    """Read all six Parquet tables in `data_dir`, raising if a required column is missing."""

    def validate_columns(name: str) -> None:
        require_columns(spark, data_dir, name, getattr(manifest, name).column_names)

    map_concurrently(spark, validate_columns, Manifest._fields)
    persons = read_table(spark, data_dir, "persons")
    return replace(read_parsed_export(spark, data_dir, demonyms), persons=persons)


def read_text_export(
    spark: SparkSession, folder: str, demonyms: DataFrame, manifest: Manifest = MANIFEST
) -> Export:
    """Read the extracted export in `folder`, raising if a file or required column is missing."""
    files = TextFiles(spark, folder, manifest)
    if files.problems:
        raise SourceError(f"{folder} is unusable: {'; '.join(files.problems.values())}")
    return Export.of_records(list(files.records().values()), demonyms)


def extract_exports(archives: DataFrame, manifest: Manifest = MANIFEST) -> Opened:
    """Decompress archives, keeping only the six source files."""
    return open_archives(archives, {table.file_name for table in manifest})


def parse_exports(
    blocks: DataFrame,
    demonyms: DataFrame,
    manifest: Manifest,
    scope: tuple[str, ...] = (),
) -> Export:
    """Parse the blocks of valid archives, each identified by the `scope` columns."""
    return Export.of_records(block_records(blocks, manifest), demonyms, scope)


def read_zip_export(
    spark: SparkSession, path: str, demonyms: DataFrame, manifest: Manifest = MANIFEST
) -> Export:
    """Read an export from a single ZIP file, raising if it is corrupt or incomplete."""
    extracted = extract_exports(read_archive_files(spark, path), manifest)
    catalog_rows = (
        catalog_archives(extracted.findings, manifest).select("problem").take(2)
    )
    problem = catalog_rows[0].problem if len(catalog_rows) == 1 else "it isn't one file"
    if problem:
        raise SourceError(f"{path} is unusable: {problem}")
    blocks = extracted.blocks_of(extracted.findings).drop(
        "archive_id", "feed", "url", "landed_at"
    )
    return parse_exports(blocks, demonyms, manifest)
