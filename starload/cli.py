"""Load exports of competition results into a star schema, keep it current, and query it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starload.catalog import all_queries
from starload.errors import LoadError, SettingsError, SourceError
from starload.loads import (
    archives,
    full,
    incremental,
    publish,
    rebuild,
    refresh,
    tails,
    text,
)
from starload.session import build_session
from starload.settings import Settings
from starload.sources import export, lookups
from starload.sources.archives import read_archive_files
from starload.sources.download import fetch_feeds
from starload.sources.files import fingerprint_files, read_export_folders
from starload.sources.tables import has_table, read_table, stream_table
from starload.storage.database import Database
from starload.storage.folder import Folder
from starload.storage.store import Store
from starload.streaming import jobs

log = logging.getLogger("starload")

_EXPORT_READERS = {
    "parquet": export.read_checked_export,
    "text": export.read_text_export,
    "zip": export.read_zip_export,
}


@dataclass
class RunContext:
    """The Spark session, settings, options and inputs for a single CLI invocation."""

    spark: SparkSession
    settings: Settings
    options: argparse.Namespace

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.settings.need("warehouse"))

    @property
    def source(self) -> str:
        return self.settings.need("source")

    def table(self, name: str) -> DataFrame:
        if not has_table(self.spark, self.source, name):
            raise SourceError(f"{self.source} has no table {name}")
        return read_table(self.spark, self.source, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.source, name)

    def archives(self) -> DataFrame:
        if has_table(self.spark, self.source, "export_archives"):
            return self.table("export_archives")
        return read_archive_files(self.spark, f"{self.source}/*/*.zip")

    def files(self) -> DataFrame:
        if has_table(self.spark, self.source, "export_files"):
            return self.table("export_files")
        return read_export_folders(self.spark, self.source)

    def history(self) -> DataFrame | None:
        has_history = has_table(self.spark, self.source, "load_history")
        return self.table("load_history") if has_history else None

    def demonyms(self) -> DataFrame:
        if self.settings.demonyms:
            return lookups.read_dictionary(self.spark, self.settings.demonyms)
        if has_table(self.spark, self.source, "lookup_files"):
            return export.read_demonyms(self.spark, self.source)
        log.warning("no demonyms are given, so nationalities will have no names")
        return lookups.empty_dictionary(self.spark)

    def export(self) -> export.Export:
        reader = _EXPORT_READERS[self.options.format]
        return reader(self.spark, self.source, self.demonyms(), self.settings.manifest)

    def version(self) -> str:
        """Return --version if given, otherwise a version based on the export files' fingerprint."""
        if self.options.version:
            return self.options.version
        manifest = self.settings.manifest
        paths = [self.source]
        if self.options.format != "zip":
            text_names = [table.file_name for table in manifest]
            parquet_names = [f"{name}.parquet" for name in manifest._fields]
            names = text_names if self.options.format == "text" else parquet_names
            existing_names = filter(Folder(self.spark, self.source).has, names)
            paths = [f"{self.source}/{name}" for name in existing_names]
        name = self.source.rstrip("/").rpartition("/")[2]
        return f"{name}-{fingerprint_files(self.spark, paths)}"

    def full_load_options(self) -> dict:
        conformed = self.settings.conformed_keys
        targets = self.settings.targets
        return {"mode": self.options.mode, "conformed": conformed, "targets": targets}


def _fetch(run: RunContext) -> DataFrame:
    """Download each configured feed's page and current export to the source directory."""
    sites = run.settings.feeds
    if not sites or any(
        site.keys() != {"base_url", "page_path"} for site in sites.values()
    ):
        raise SettingsError(
            "the settings file must list feeds, each with base_url and page_path"
        )
    feeds = run.spark.createDataFrame(
        [{"feed": feed, **site} for feed, site in sites.items()]
    )
    return fetch_feeds(feeds, run.source, link_suffix=run.settings.link_suffix)


def _refresh(run: RunContext) -> DataFrame:
    """Find each feed's current export on its download page, and load it if it is new."""
    return refresh.refresh_feeds(
        run.store,
        run.table("index_pages"),
        run.table("export_archives"),
        run.demonyms(),
        run.history(),
        run.settings.manifest,
        link_suffix=run.settings.link_suffix,
        conformed=run.settings.conformed_keys,
    )


def _load(run: RunContext) -> DataFrame:
    """Load one full export from a ZIP archive or a directory of text files or Parquet tables."""
    source, version = run.export(), run.version()
    if not full.load_full_export(run.store, source, version, **run.full_load_options()):
        log.info("version %s is loaded already", version)
    return full.latest_load_summary(run.store.snapshot(), run.settings.targets)


def _load_text(run: RunContext) -> DataFrame:
    """Load a directory of text files of any size, and report on each file and table."""
    inputs = run.source, run.demonyms(), run.version(), run.settings.manifest
    return text.load_text_export(run.store, *inputs, **run.full_load_options())


def _load_text_tail(run: RunContext) -> DataFrame:
    """Load the records appended to a directory's text files since the last load."""
    load_options = {
        "export_no": run.options.export_no,
        "conformed": run.settings.conformed_keys,
    }
    return text.load_text_tail(
        run.store, run.source, run.demonyms(), run.settings.manifest, **load_options
    )


def _load_new(run: RunContext) -> DataFrame:
    """Incrementally load the given export number, or all pending exports."""
    source = run.export()
    conformed = run.settings.conformed_keys
    if run.options.export_no is None:
        log.info(
            "loaded %s",
            incremental.load_new_exports(run.store, source, conformed=conformed),
        )
    elif not incremental.load_export(
        run.store, source, run.options.export_no, conformed=conformed
    ):
        log.info("export %s is loaded already", run.options.export_no)
    return incremental.batch_summary(run.store.snapshot()).orderBy(
        "export_no", "table_name"
    )


def _load_archives(run: RunContext) -> DataFrame:
    """Load each feed's latest usable archive."""
    manifest = run.settings.manifest
    conformed = run.settings.conformed_keys
    archives.load_archives(
        run.store, run.archives(), run.demonyms(), manifest, conformed=conformed
    )
    return archives.archive_summary(run.store.snapshot())


def _load_tails(run: RunContext) -> DataFrame:
    """Append facts from the new result lines of each extracted feed."""
    return tails.load_tails(
        run.store, run.files(), run.history(), run.settings.manifest
    )


def _sync(run: RunContext) -> DataFrame:
    """Append to each extracted feed's facts, or rebuild them if previously loaded rows changed."""
    rebuild.sync_facts(run.store, run.files(), run.settings.manifest)
    log_entries = run.store.read(rebuild.EXPORT_LOG)
    return log_entries.select(
        "feed", "export_no", "action", "fact_rows", "participants"
    )


def _start_stream(run: RunContext) -> StreamingQuery:
    store = run.store
    settings = run.settings
    trigger_options = {"interval": run.options.interval}
    match run.options.job:
        case "archives":
            inputs = run.stream("export_archives"), run.demonyms(), settings.manifest
            return jobs.start_feed_refresh(
                store, *inputs, conformed=settings.conformed_keys, **trigger_options
            )
        case "attendance":
            inputs = run.stream("results"), run.table("competitions")
            return jobs.start_attendance_upsert(store, *inputs, **trigger_options)
        case "matches":
            inputs = run.stream("results"), run.stream("competitions")
            return jobs.start_result_matching(store, *inputs, **trigger_options)
        case "versions":
            pages = run.stream("index_pages")
            return jobs.start_version_tracking(
                store, pages, link_suffix=settings.link_suffix, **trigger_options
            )
        case _:
            return jobs.start_head_count_upsert(
                store, run.stream("results"), **trigger_options
            )


def _stream(run: RunContext) -> DataFrame:
    """Process new data since the last run and exit, or keep running with --interval."""
    _start_stream(run).awaitTermination()
    return run.store.snapshot().row_counts()


def _publish(run: RunContext) -> DataFrame:
    """Publish one export's star schema to a relational database and profile the target tables."""
    settings = run.settings
    connection_args = settings.database_properties, settings.database_connections
    database = Database(run.spark, settings.need("database_url"), *connection_args)
    publish_options = {
        "append": run.options.append,
        "conformed": settings.conformed_keys,
    }
    for name in publish.publish_star(database, run.export(), **publish_options):
        log.warning("%s breaks its constraints and is rejected", name)
    return publish.profile_published(database).orderBy("table_name", "column_name")


def _query(run: RunContext) -> DataFrame:
    """Run a built-in query, audit, report or model on the input tables."""
    return all_queries()[run.options.name](run.spark, run.source)


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _sql(run: RunContext) -> DataFrame:
    """Run Spark SQL on the warehouse's tables."""
    run.store.snapshot().create_views()
    return run.spark.sql(run.options.statement)


def _compact(run: RunContext) -> DataFrame:
    """Compact the warehouse's tables and log the directories that are no longer used."""
    for table in run.store.snapshot().tables():
        run.store.compact(table)
    for folder in run.store.snapshot().unused_folders():
        log.info("unused: %s", folder)
    return run.store.snapshot().row_counts()


def _build_shared_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--settings",
        help="TOML file with defaults for these options, and the wanted columns",
    )
    add("--source", help="where the input lies")
    add("--warehouse", help="folder of the stored tables")
    add("--demonyms", help="JSON file that maps countries to demonyms")
    add("--link-suffix", help="how the link to an export ends")
    add("--file-prefix", help="what precedes the table name in an export's file names")
    add(
        "--conformed-keys",
        action="store_true",
        default=None,
        help="key dimensions by country id",
    )
    add("--master", help="Spark master, if not run through spark-submit")
    add(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    add("--show", type=int, default=50, help="how many rows of the result to show")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starload", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[RunContext], DataFrame]
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = commands.add_parser(
            name,
            help=help_text,
            description=help_text,
            parents=[_build_shared_parser()],
        )
        subparser.set_defaults(run=handler, format="parquet")
        return subparser

    add_command("fetch", _fetch)
    add_command("refresh", _refresh)
    load_parser = add_command("load", _load)
    load_text_parser = add_command("load-text", _load_text)
    load_text_parser.set_defaults(format="text")
    for add in (load_parser.add_argument, load_text_parser.add_argument):
        add(
            "--version",
            help="the export's version; by default a digest of its files' listing",
        )
        add(
            "--mode", choices=["append", "replace"], help="if another version is loaded"
        )
    add_command("load-text-tail", _load_text_tail).add_argument("--export-no", type=int)
    add_command("load-new", _load_new).add_argument("--export-no", type=int)
    add_command("load-archives", _load_archives)
    add_command("load-tails", _load_tails)
    add_command("sync", _sync)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "job", choices=["archives", "attendance", "matches", "versions", "heads"]
    )
    stream_parser.add_argument(
        "--interval", help="time between batches, such as '5 minutes'"
    )
    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("--database-url", help="JDBC address of the database")
    publish_parser.add_argument(
        "--append", action="store_true", help="add to another export's rows"
    )
    for command_parser in (load_parser, publish_parser):
        command_parser.add_argument(
            "--format", choices=_EXPORT_READERS, default="parquet"
        )
    add_command("query", _query).add_argument(
        "name", choices=sorted(all_queries()), metavar="name"
    )
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    add_command("sql", _sql).add_argument("statement")
    add_command("compact", _compact)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = Settings.load(options.settings, vars(options))
        result = options.run(
            RunContext(build_session(options.master), settings, options)
        )
    except LoadError as error:
        log.error("%s", error)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
    return 0
