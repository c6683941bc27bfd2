import tempfile
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starload.errors import SettingsError, WarehouseError
from starload.session import map_concurrently
from starload.storage import scratch
from starload.storage.database import Database, embedded_database
from starload.storage.store import BUCKETS_SETTING, Store
from starload.storage.table import Table
from tests.helpers import to_multiset, make_df

COUNTS_TABLE = Table(
    "Counts", {"Id": "string", "n": "bigint"}, key=("Id",), bucket_by="Id"
)


def counts(spark, **values):
    """Create a DataFrame for `COUNTS_TABLE` with the column order reversed."""
    return make_df(spark, [(n, key) for key, n in values.items()], "n int, Id string")


def read_as_dict(reader):
    rows = reader.read(COUNTS_TABLE).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def add(store, **values):
    with store.begin() as load:
        load.upsert(COUNTS_TABLE, counts(store.spark, **values), {"n": F.sum("n")})


def test_create_is_idempotent_and_rejects_schema_mismatch(store):
    store.create(COUNTS_TABLE)
    assert read_as_dict(store) == {}
    add(store, a=1)
    store.create(COUNTS_TABLE)
    assert read_as_dict(Store(store.spark, store.location)) == {"a": 1}
    with pytest.raises(WarehouseError, match="other columns"):
        store.create(Table("Counts", {"Id": "int"}))


def test_load_is_visible_to_readers_only_after_commit(spark, store):
    load = store.begin()
    load.append(COUNTS_TABLE, counts(spark, a=1))
    load.advance("source", 0)
    assert (read_as_dict(load), read_as_dict(store)) == ({"a": 1}, {})
    assert not store.snapshot().has_reached("source", 0)
    load.commit()
    assert read_as_dict(store) == {"a": 1}
    assert store.snapshot().has_reached("source", 0)


def test_failed_load_leaves_table_unchanged(spark, store):
    add(store, a=1)
    with pytest.raises(PySparkException), store.begin() as load:
        load.upsert(COUNTS_TABLE, counts(spark, a=5), {"n": F.sum("n")})
        load.append(
            COUNTS_TABLE, spark.range(1).selectExpr("'b' AS Id", "1 DIV id AS n")
        )
    assert read_as_dict(store) == {"a": 1}
    assert store.snapshot().unused_folders()


def test_commit_fails_after_concurrent_commit(spark, store):
    stale_load = store.begin()
    stale_load.append(COUNTS_TABLE, counts(spark, a=1))
    add(store, b=2)
    with pytest.raises(FileExistsError):
        stale_load.commit()
    assert read_as_dict(store) == {"b": 2}


def test_upsert_reads_and_rewrites_only_affected_bucket(store, configure):
    configure({BUCKETS_SETTING: "16"})
    expected = {f"k{i}": i for i in range(200)}
    add(store, **expected)
    old_snapshot = store.snapshot()
    files = set(store.read(COUNTS_TABLE).inputFiles())
    (affected_file,) = old_snapshot.read_near(
        COUNTS_TABLE, counts(store.spark, k7=0)
    ).inputFiles()
    paths = (Path(file.removeprefix("file:")) for file in files - {affected_file})
    other_buckets = {path: path.read_bytes() for path in paths}
    assert len(other_buckets) == 15

    # Temporarily corrupt the other buckets so that any attempt to read them fails.
    configure({BUCKETS_SETTING: "5"})
    for path in other_buckets:
        path.write_bytes(b"spoilt")
    add(store, k7=10)
    for path, content in other_buckets.items():
        path.write_bytes(content)
    assert files - set(store.read(COUNTS_TABLE).inputFiles()) == {affected_file}
    assert (read_as_dict(old_snapshot), read_as_dict(store)) == (
        expected,
        expected | {"k7": 17},
    )


def test_folder_is_unused_after_all_its_buckets_are_replaced(store):
    add(store, a=1, b=2, c=3)
    add(store, a=1)
    assert not store.snapshot().unused_folders()
    add(store, b=1, c=1)
    assert [
        "/0000000001-" in folder for folder in store.snapshot().unused_folders()
    ] == [True]


def test_delete_and_compact_preserve_remaining_rows(spark, store):
    add(store, a=1, b=2)
    add(store, c=3)
    with store.begin() as load:
        load.delete(COUNTS_TABLE, counts(spark, a=0, z=0).select("Id"))
    store.compact(COUNTS_TABLE)
    assert read_as_dict(store) == {"b": 2, "c": 3}
    files = store.read(COUNTS_TABLE).inputFiles()
    assert len(files) == len({Path(file).parent.name for file in files})


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    folder = Path(scratch.shared_folder(spark).removeprefix("file:"))
    assert files and all(
        folder in Path(file.removeprefix("file:")).parents for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def files_exist(df):
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = map_concurrently(spark, scratch.materialize, [unscoped_df])
        assert files_exist(scoped_df)
    assert files_exist(unscoped_df) and not files_exist(scoped_df)


@pytest.fixture
def chosen_folders(spark, monkeypatch, tmp_path):
    """Simulate an unset checkpoint directory and record the paths passed to `setCheckpointDir`."""
    checkpoint_dirs = []
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    return checkpoint_dirs


def test_local_session_falls_back_to_default_checkpoint_dir(spark, chosen_folders):
    assert [scratch.shared_folder(spark)] == chosen_folders


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(
    spark, chosen_folders, monkeypatch, master
):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.shared_folder(spark)
    assert not chosen_folders


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        db.create(COUNTS_TABLE)
        yield db


def test_database_round_trips_strings_unchanged(spark, database):
    values = {"a": 1, "a ": None, "": 3, "北京 🎲'\"": 4, "long " * 20_000: 5}
    assert database.append(COUNTS_TABLE, counts(spark, **values))
    database.create(COUNTS_TABLE)
    assert read_as_dict(database) == values


def test_database_rejects_batch_with_duplicate_or_existing_key(spark, database):
    assert database.append(COUNTS_TABLE, counts(spark, a=1))
    assert not database.append(COUNTS_TABLE, counts(spark, a=2, b=2))
    assert not database.append(
        COUNTS_TABLE, counts(spark, c=1, d=1).union(counts(spark, c=2))
    )
    assert read_as_dict(database) == {"a": 1}


def test_table_with_unexpected_rows_or_missing_columns_raises(spark, database):
    for _ in range(2):
        assert database.append(COUNTS_TABLE, counts(spark, a=1), alone=True)
    with pytest.raises(WarehouseError, match="other rows"):
        database.append(COUNTS_TABLE, counts(spark, b=1), alone=True)
    with pytest.raises(WarehouseError, match="lacks note"):
        database.create(COUNTS_TABLE.tagged({"note": "string"}))
    assert read_as_dict(database) == {"a": 1}


def test_database_enforces_not_null_constraint_on_key(database):
    with pytest.raises(Py4JJavaError, match="NULL"):
        database.execute('INSERT INTO "Counts" VALUES (NULL, 1, 1, 1)')


def test_externally_created_table_keeps_existing_rows(spark):
    with embedded_database(spark) as database:
        database.execute(
            'CREATE TABLE "Counts" ("Id" varchar(30) PRIMARY KEY, "n" bigint)'
        )
        database.execute("""INSERT INTO "Counts" VALUES ('a', 1)""")
        database.create(COUNTS_TABLE)
        assert not database.append(COUNTS_TABLE, counts(spark, a=2))
        assert database.append(COUNTS_TABLE, counts(spark, b=2))
        assert read_as_dict(database) == {"a": 1, "b": 2}


def test_append_retry_completes_partial_write(spark, database):
    df = spark.range(500).selectExpr("string(id) AS Id", "id AS n")
    database.append(COUNTS_TABLE, df)
    database.execute('DELETE FROM "Counts" WHERE "Slice_no" < 100')
    assert database.append(COUNTS_TABLE, df.repartition(3))
    assert to_multiset(database.read(COUNTS_TABLE)) == to_multiset(df)


def test_append_removes_duplicates_from_task_retries(spark, database, monkeypatch):
    original_write = Database._write

    def write_with_duplicates(self, table, df, mode):
        monkeypatch.undo()
        original_write(self, table, df.union(df.filter("Slice_no < 100")), mode)

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    df = spark.range(500).selectExpr("string(id) AS Id", "id AS n")
    assert database.append(COUNTS_TABLE, df)
    assert to_multiset(database.read(COUNTS_TABLE)) == to_multiset(df)
