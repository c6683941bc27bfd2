"""Quality gate for append-only files: each export's new records load as an all-or-nothing batch.

Whether a batch is accepted depends on which earlier batches of its feed were accepted. Instead of
replaying exports sequentially, all batches are validated together, and only those with key
conflicts need further iterations.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.changes.snapshots import export_order_window, list_readable_snapshots
from starload.manifest import MANIFEST, SourceTable
from starload.operators.columns import union_all
from starload.operators.constraints import (
    VERDICT_COLUMNS,
    lacks_required_value,
    tally_keys,
    verdict,
)
from starload.operators.skew import skew_join
from starload.session import run_concurrently
from starload.sources.files import read_records, with_bodies
from starload.storage.scratch import materialize
from starload.storage.store import Store
from starload.storage.table import Table

_BATCH_COLUMNS = {"feed": "string", "export_no": "int"}
_KEY = ["feed", "competition_id"]
_BATCH_RECORD_KEY = [*_KEY, "export_no"]

ACCEPTED_COMPETITIONS = Table(
    "accepted_competitions",
    {**_BATCH_COLUMNS, "ordinal": "bigint", **MANIFEST.competitions.column_types},
    key=("competition_id",),
    required=("city_name", "start_year", "start_month", "start_day"),
    scope=("feed",),
)
BATCH_VERDICTS = Table(
    "batch_verdicts", {**_BATCH_COLUMNS, "n_records": "bigint", **VERDICT_COLUMNS}
)
VIOLATIONS = Table(
    "violations",
    {
        **_BATCH_COLUMNS,
        "ordinal": "bigint",
        "competition_id": "string",
        "rule": "string",
    },
)


def _list_new_batches(
    files: DataFrame, processed: DataFrame, source: SourceTable
) -> DataFrame:
    """List the unprocessed files, each with n_before, the record count of the previous file."""
    pending = list_readable_snapshots(files, source, processed)
    all_batches = pending.unionByName(
        processed.select(*_BATCH_COLUMNS, "n_records"), allowMissingColumns=True
    )
    previous_count = F.lag("n_records", default=0).over(export_order_window())
    return all_batches.withColumn("n_before", previous_count).filter(
        "file_id IS NOT NULL"
    )


def _exclude_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    batches = batches.select(*_BATCH_COLUMNS).distinct()
    return skew_join(
        rows, batches, list(_BATCH_COLUMNS), "left_anti", salt_by=["competition_id"]
    )


def _resolve_key_conflicts(batch_keys: DataFrame) -> DataFrame:
    """Resolve key conflicts between otherwise valid batches and return the accepted batches' keys.

    A batch holding the earliest occurrence of each of its keys is always accepted, so any later
    batch containing one of those keys is rejected. Removing rejected batches can make other
    batches the earliest, so this iterates over the keys that still conflict.
    """
    key_window = Window.partitionBy(*_KEY)
    conflicting_keys, rejected = batch_keys, []
    while True:
        conflicting_keys = materialize(
            conflicting_keys.withColumn("holder", F.min("export_no").over(key_window))
            .withColumn("last_rival", F.max("export_no").over(key_window))
            .filter("last_rival > holder")
        )
        if conflicting_keys.isEmpty():
            return (
                _exclude_batches(batch_keys, union_all(rejected))
                if rejected
                else batch_keys
            )
        batch_conflicts = (
            conflicting_keys.filter("export_no > holder")
            .select(*_BATCH_COLUMNS, "holder")
            .distinct()
        )
        unresolved = batch_conflicts.selectExpr("feed", "export_no AS holder")
        rejected.append(
            materialize(
                batch_conflicts.join(unresolved, ["feed", "holder"], "left_anti")
            )
        )
        conflicting_keys = _exclude_batches(conflicting_keys, rejected[-1])


def _check_batch_keys(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Count rows per batch and key, setting _is_stored if an earlier accepted batch has the key."""
    batch_scoped_table = replace(ACCEPTED_COMPETITIONS, scope=tuple(_BATCH_COLUMNS))
    key_stats = tally_keys(rows, batch_scoped_table).select(
        *_BATCH_RECORD_KEY, "_copies", "_incomplete", "_is_repeated"
    )
    key_stats = materialize(key_stats)
    valid_keys = _exclude_batches(
        key_stats, key_stats.filter("_incomplete > 0 OR _is_repeated")
    )
    accepted_keys = _resolve_key_conflicts(
        valid_keys.select(*_BATCH_RECORD_KEY).union(existing.select(*_BATCH_RECORD_KEY))
    )
    joined = key_stats.join(
        accepted_keys.withColumnRenamed("export_no", "stored_in"), _KEY, "left"
    )
    return joined.selectExpr(
        "*", "coalesce(stored_in < export_no, false) AS _is_stored"
    )


def _find_violations(rows: DataFrame, key_stats: DataFrame) -> DataFrame:
    duplicate_keys = key_stats.filter("_is_repeated OR _is_stored")
    violated_rules = F.array(
        F.when(lacks_required_value(ACCEPTED_COMPETITIONS), "required_value"),
        F.when(F.col("_is_repeated"), "repeated_key"),
        F.when(F.col("_is_stored"), "stored_key"),
    )
    flagged = skew_join(
        rows, duplicate_keys, _BATCH_RECORD_KEY, "left", salt_by=["ordinal"]
    )
    return flagged.withColumn("rule", F.explode(violated_rules)).filter(
        "rule IS NOT NULL"
    )


def validate_and_load_new_records(
    store: Store, files: DataFrame, source: SourceTable = MANIFEST.competitions
) -> None:
    """Validate the competition records appended by each new export and load the accepted batches.

    A batch is rejected if a record is missing a required value, or its id is duplicated in the
    batch or in an earlier accepted batch of the feed. `VIOLATIONS` lists each such record and rule.
    """
    with store.begin() as load:
        batches = materialize(
            _list_new_batches(files, load.read(BATCH_VERDICTS), source)
        )
        records = read_records(with_bodies(batches, files), source)
        new_records = materialize(records.filter("ordinal > n_before"))
        key_stats = _check_batch_keys(new_records, load.read(ACCEPTED_COMPETITIONS))
        # Union in the batch list with null key counts so that empty batches also get a verdict.
        batch_groups = key_stats.unionByName(batches, allowMissingColumns=True).groupBy(
            *_BATCH_COLUMNS
        )
        verdicts = batch_groups.agg(F.expr("max(n_records) AS n_records"), *verdict())
        verdicts = load.append(BATCH_VERDICTS, verdicts)
        accepted_records = _exclude_batches(
            new_records, verdicts.filter("NOT accepted")
        )
        run_concurrently(
            load.spark,
            partial(load.append, ACCEPTED_COMPETITIONS, accepted_records),
            partial(load.append, VIOLATIONS, _find_violations(new_records, key_stats)),
        )
