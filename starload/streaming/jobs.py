"""Streaming jobs. Each returns its running query; see `start_loading` for `interval`."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.loads.archives import FEED_STAR, absorb_archives
from starload.manifest import MANIFEST, Manifest
from starload.operators.columns import drop_null_rows
from starload.operators.skew import skew_join
from starload.plans.facts import attendance, with_place_and_date_keys
from starload.plans.schema import ATTENDANCE, GRAIN, MEASURE
from starload.session import run_concurrently
from starload.sources.pages import EXPORT_LINK_SUFFIX, offered_exports
from starload.storage.scratch import materialize
from starload.storage.store import Load, Snapshot, Store
from starload.storage.table import Table
from starload.streaming.sink import start_loading

_FETCH_TYPE = "struct<fetched_at:timestamp_ntz,page_id:bigint>"

LIVE_ATTENDANCE = replace(ATTENDANCE, key=GRAIN, bucket_by="Competition_id")
SEEN_RESULTS = Table(
    "seen_results",
    {
        "row_id": "bigint",
        "competition_id": "string",
        "event_id": "string",
        "person_country_id": "string",
    },
    bucket_by="competition_id",
)
SEEN_COMPETITIONS = Table(
    "seen_competitions",
    {
        "competition_row_id": "bigint",
        "competition_id": "string",
        "Localization_id": "string",
        "Time_id": "string",
    },
    bucket_by="competition_id",
)
MATCHED_RESULTS = Table(
    "matched_results",
    {
        "row_id": "bigint",
        "competition_row_id": "bigint",
        **SEEN_RESULTS.columns,
        **SEEN_COMPETITIONS.columns,
    },
)
OFFERED_VERSIONS = Table(
    "offered_versions",
    {
        "feed": "string",
        "version": "string",
        "n_pages": "bigint",
        "first": _FETCH_TYPE,
        "last": _FETCH_TYPE,
    },
    key=("feed", "version"),
    bucket_by="feed",
)
# Deduplication state: rows with a puzzle track entries, and rows with a null puzzle track persons.
SIGHTINGS = Table(
    "sightings",
    dict.fromkeys(("competition_id", "person_id", "puzzle"), "string"),
    bucket_by="competition_id",
)
HEAD_COUNTS = Table(
    "head_counts",
    {"competition_id": "string", "n_persons": "bigint", "n_entries": "bigint"},
    key=("competition_id",),
    bucket_by="competition_id",
)


def start_feed_refresh(
    store: Store,
    archives: DataFrame,
    demonyms: DataFrame,
    manifest: Manifest = MANIFEST,
    *,
    conformed: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh each feed's star schema from its latest valid archive as archives arrive."""
    store.create(*FEED_STAR)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        absorb_archives(load, batch_df, demonyms, manifest, conformed=conformed)

    return start_loading(archives, store, "archives", process_batch, interval)


def start_attendance_upsert(
    store: Store,
    results: DataFrame,
    competitions: DataFrame,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate incoming results and upsert them into `LIVE_ATTENDANCE`, the job's only state."""

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        load.upsert(
            LIVE_ATTENDANCE,
            attendance(batch_df, competitions),
            {MEASURE: F.sum(MEASURE)},
        )

    # Column pruning isn't pushed down from a micro-batch to the stream, so select up front.
    pruned_df = results.select("competition_id", "event_id", "person_country_id")
    return start_loading(pruned_df, store, "attendance", process_batch, interval)


def start_result_matching(
    store: Store,
    results: DataFrame,
    competitions: DataFrame,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Join results to competitions, appending to `MATCHED_RESULTS` once both sides have arrived.

    Matched results also stay in state, because the same competition ID may arrive again.
    """
    keyed = with_place_and_date_keys(competitions).withColumnRenamed(
        "row_id", "competition_row_id"
    )
    union_df = SEEN_RESULTS.conform(results).unionByName(
        SEEN_COMPETITIONS.conform(keyed), allowMissingColumns=True
    )

    def join(results_df: DataFrame, competitions_df: DataFrame) -> DataFrame:
        return skew_join(
            results_df, competitions_df, ["competition_id"], salt_by=["row_id"]
        )

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        new_results, new_competitions = run_concurrently(
            load.spark,
            partial(load.append, SEEN_RESULTS, batch_df.filter("row_id IS NOT NULL")),
            partial(load.append, SEEN_COMPETITIONS, batch_df.filter("row_id IS NULL")),
        )
        matches = join(new_results, load.read_near(SEEN_COMPETITIONS, new_results))
        if buckets := load.base.touched_buckets(SEEN_RESULTS, new_competitions):
            matches = matches.union(
                join(load.base.read(SEEN_RESULTS, buckets), new_competitions)
            )
        load.append(MATCHED_RESULTS, matches)

    valid_df = union_df.filter("competition_id IS NOT NULL")
    return start_loading(valid_df, store, "matches", process_batch, interval)


def start_version_tracking(
    store: Store,
    pages: DataFrame,
    *,
    link_suffix: str = EXPORT_LINK_SUFFIX,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each version's page count and its first and last fetch in `OFFERED_VERSIONS`."""
    aggregations = {
        "n_pages": F.sum("n_pages"),
        "first": F.min("first"),
        "last": F.max("last"),
    }
    fetch = F.struct("fetched_at", "page_id")
    exports_df = offered_exports(pages, link_suffix).filter("version IS NOT NULL")
    updates_df = exports_df.withColumns(
        {"n_pages": F.lit(1), "first": fetch, "last": fetch}
    )

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        load.upsert(OFFERED_VERSIONS, batch_df, aggregations)

    return start_loading(updates_df, store, "versions", process_batch, interval)


def read_offered_versions(snapshot: Snapshot) -> DataFrame:
    """Return the tracked versions, with `is_current` flagging the most recently seen per feed."""
    versions = snapshot.read(OFFERED_VERSIONS)
    latest = versions.groupBy("feed").agg(
        F.expr("max(last) AS last"), F.expr("true AS is_last")
    )
    return versions.join(latest, ["feed", "last"], "left").selectExpr(
        "feed",
        "version",
        "n_pages",
        "first.page_id AS first_page_id",
        "last.page_id AS last_page_id",
        "is_last IS NOT NULL AS is_current",
    )


def _filter_new_sightings(load: Load, keys_df: DataFrame) -> DataFrame:
    if load.is_unwritten(SIGHTINGS):
        return keys_df
    # A batch affects few competitions, so only their state needs to be read and shuffled.
    keys_df = materialize(keys_df)
    affected = materialize(keys_df.select("competition_id").distinct())
    state_df = load.read_near(SIGHTINGS, affected)
    state_df = skew_join(
        state_df, affected, ["competition_id"], "left_semi", salt_by=["person_id"]
    )
    join_condition = [
        keys_df[name].eqNullSafe(state_df[name]) for name in SIGHTINGS.columns
    ]
    return keys_df.join(state_df, join_condition, "left_anti")


def start_head_count_upsert(
    store: Store, results: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain distinct competitor and puzzle entry counts per competition in `HEAD_COUNTS`.

    Each result yields an entry key and a person key. The keys are deduplicated against
    `SIGHTINGS`, so only new ones increment the counts.
    """
    valid_df = drop_null_rows(results, ["competition_id", "person_id"])

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        puzzle_expr = "explode(array(NULL, event_id)) AS puzzle"
        keys_df = batch_df.selectExpr(
            "competition_id", "person_id", puzzle_expr
        ).distinct()
        new_keys_df = load.append(SIGHTINGS, _filter_new_sightings(load, keys_df))
        deltas = new_keys_df.groupBy("competition_id").agg(
            F.expr("count_if(puzzle IS NULL) AS n_persons"),
            F.expr("count(puzzle) AS n_entries"),
        )
        load.upsert(
            HEAD_COUNTS,
            deltas,
            {name: F.sum(name) for name in ("n_persons", "n_entries")},
        )

    entries_df = valid_df.select("competition_id", "person_id", "event_id")
    return start_loading(entries_df, store, "head_counts", process_batch, interval)
