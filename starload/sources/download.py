"""Fetch download pages and their linked archives for multiple feeds in parallel.

This is the only step that uses the network. It appends to the index_pages and export_archives
input tables, which all other jobs work from.
"""

import http.client
import urllib.request
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.sources.archives import open_archives
from starload.sources.pages import EXPORT_LINK_SUFFIX, offered_exports
from starload.sources.tables import append_to_table, has_table, read_table
from starload.storage.scratch import materialize


def _with_payloads(
    requests: DataFrame, n_connections: int, timeout: float
) -> DataFrame:
    """Download each row's url into a binary payload column, which is null on failure."""

    def download(url: str) -> bytes | None:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read()
        except (OSError, ValueError, http.client.HTTPException):
            return None

    def download_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch["url"].to_pylist()):
                payload = pa.array([download(url)], pa.binary())
                yield batch.slice(index, 1).append_column("payload", payload)

    schema = f"{requests.schema.toDDL()}, payload binary"
    return requests.repartition(n_connections, "url").mapInArrow(
        download_batches, schema
    )


def fetch_feeds(
    feeds: DataFrame,
    data_dir: str,
    *,
    link_suffix: str = EXPORT_LINK_SUFFIX,
    n_connections: int = 16,
    timeout: float = 60,
) -> DataFrame:
    """Ingest the page for each (feed, base_url, page_path) row, and its export if it is new.

    An export whose stored archive is corrupt is downloaded again. Returns feed, url and status:
    'no_page', 'no_link', 'landed_before', 'failed' or 'landed'.
    """
    spark = feeds.sparkSession
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    fetch_id = F.xxhash64("feed", now)
    requests = feeds.selectExpr(
        "feed", "base_url", "concat(base_url, page_path) AS url"
    )
    html = F.make_valid_utf8(F.col("payload").cast("string"))
    pages = materialize(
        _with_payloads(requests, n_connections, timeout)
        .withColumns({"page_id": fetch_id, "fetched_at": now, "html": html})
        .drop("url", "payload")
    )

    links = offered_exports(
        pages.withColumn("has_page", F.isnotnull("html")), link_suffix
    )
    links = materialize(links.select("feed", "url", "has_page"))
    pending = links.filter("url IS NOT NULL").select("feed", "url")
    if has_table(spark, data_dir, "export_archives"):
        existing = read_table(spark, data_dir, "export_archives").join(
            pending, pending.columns, "left_semi"
        )
        valid_archives = open_archives(existing, members=()).findings.filter(
            "damage IS NULL"
        )
        pending = pending.join(valid_archives, pending.columns, "left_anti")
    attempts = _with_payloads(pending, n_connections, timeout)
    attempts = materialize(
        attempts.withColumns({"archive_id": fetch_id, "landed_at": now})
    )

    # Write archives first, so no job sees a page before its export is available.
    append_to_table(attempts.filter("payload IS NOT NULL"), data_dir, "export_archives")
    append_to_table(pages, data_dir, "index_pages")
    outcomes = attempts.selectExpr(
        "feed", "nvl2(payload, 'landed', 'failed') AS outcome"
    )
    status = """CASE WHEN NOT has_page THEN 'no_page'
                     WHEN url IS NULL THEN 'no_link'
                     ELSE coalesce(outcome, 'landed_before') END AS status"""
    return links.join(outcomes, "feed", "left").selectExpr("feed", "url", status)
