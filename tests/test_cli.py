import json

import pytest

from starload.catalog import all_queries
from starload.cli import main
from starload.errors import SettingsError
from starload.plans.schema import ATTENDANCE, STAR
from starload.settings import Settings
from tests import small_export
from tests.helpers import to_multiset
from tests.made_up import export_members, write_tables, make_zip
from tests.small_export import DEMONYMS, RECORDS, WAREHOUSE

CUSTOM_LAYOUT = """
file_prefix = "dump-"

[columns.Results]
event_id = "discipline"
"""
CUSTOM_TARGETS = """
[tables.Puzzle]
name = "discipline"
keep = ["Id"]
rename = { Id = "code" }

[tables.Attendance]
keep = ["Country_id", "Number_of_participants"]
rename = { Number_of_participants = "n" }
"""


@pytest.fixture
def run(store):
    def run_command(*arguments, source=""):
        return main(
            [
                *map(str, arguments),
                "--source",
                str(source),
                "--warehouse",
                store.location,
            ]
        )

    return run_command


@pytest.fixture
def settings_file(tmp_path):
    (tmp_path / "demonyms.json").write_text(json.dumps(DEMONYMS))
    path = tmp_path / "settings.toml"
    path.write_text(f'demonyms = "{tmp_path}/demonyms.json"' + CUSTOM_LAYOUT)
    return path


@pytest.mark.parametrize("form", ["zip", "text"])
def test_load_supports_custom_export_layout(run, store, tmp_path, settings_file, form):
    members = export_members(Settings.load(settings_file, {}).manifest, **RECORDS)
    assert "discipline" in dict(members)["dump-Results.tsv"]
    (tmp_path / "v1.zip").write_bytes(make_zip(members))
    for name, content in members:
        (tmp_path / name).write_text(content, encoding="utf-8")
    source = tmp_path / "v1.zip" if form == "zip" else tmp_path
    assert (
        run("load", "--format", form, "--settings", settings_file, source=source) == 0
    )
    for table in STAR:
        assert to_multiset(store.read(table)) == to_multiset(WAREHOUSE[table.name])


def test_load_fails_on_missing_file_or_column(spark, run, store, tmp_path, caplog):
    (tmp_path / "v1.zip").write_bytes(make_zip(export_members()[:-1]))
    assert run("load", "--format", "zip", source=tmp_path / "v1.zip") == 1
    assert "export_Persons.tsv is absent" in caplog.text
    (tmp_path / "settings.toml").write_text('[columns.Persons]\nbirthday = "born"')
    source = write_tables(tmp_path, {})
    assert run("load", "--settings", tmp_path / "settings.toml", source=source) == 1
    assert "lacks the wanted columns birthday" in caplog.text
    assert store.snapshot().tables() == []


def write_text_export(export_dir, **records):
    export_dir.mkdir(parents=True)
    for name, content in export_members(**RECORDS | records):
        (export_dir / name).write_text(content, encoding="utf-8")
    return export_dir


def test_different_exports_with_same_directory_name_are_distinct_versions(
    run, store, tmp_path
):
    monday_dir = write_text_export(
        tmp_path / "mon" / "export", results=RECORDS["results"][:2]
    )
    tuesday_dir = write_text_export(tmp_path / "tue" / "export")
    for source, mode in (
        (monday_dir, "replace"),
        (tuesday_dir, "replace"),
        (tuesday_dir, "append"),
    ):
        assert run("load", "--format", "text", "--mode", mode, source=source) == 0
    assert to_multiset(store.read(ATTENDANCE)) == to_multiset(WAREHOUSE["Attendance"])


def test_load_uses_configured_table_names_and_columns(spark, run, store, tmp_path):
    (tmp_path / "targets.toml").write_text(CUSTOM_TARGETS)
    source = write_text_export(tmp_path / "export")
    assert run("load-text", "--settings", tmp_path / "targets.toml", source=source) == 0
    stored = {table.name: store.read(table) for table in store.snapshot().tables()}
    assert stored["discipline"].columns == ["code"] and "Puzzle" not in stored
    assert stored["Attendance"].columns == ["Country_id", "n"]
    # Nationality is not part of this grain, so results with a null nationality are counted too.
    assert dict(stored["Attendance"].collect()) == {"Poland": 4, "USA": 1, "Brazil": 2}
    with pytest.raises(SettingsError, match="must keep Id"):
        assert Settings(tables={"Puzzle": {"keep": ["Name"]}}).targets


def test_load_text_tail_reports_grown_files(run, tmp_path, capsys):
    assert run("load-text-tail", source=write_text_export(tmp_path / "export")) == 0
    assert "grown" in capsys.readouterr().out


def test_incremental_loads_can_be_compacted_and_queried(spark, run, tmp_path):
    source = write_tables(
        tmp_path, small_export.parsed_rows({"results": [1, 1, 2, 2, 2, 2, 2]})
    )
    assert run("load-new", "--export-no", 1, source=source) == 0
    assert run("load-new", source=source) == 0
    assert run("compact") == 0
    totals_sql = (
        "SELECT export_no, sum(Number_of_participants) AS n FROM Attendance GROUP BY 1"
    )
    assert run("sql", totals_sql, "--output", tmp_path / "totals") == 0
    assert dict(spark.read.parquet(str(tmp_path / "totals")).collect()) == {1: 2, 2: 4}


def test_load_archives_reads_one_directory_per_feed(spark, run, tmp_path):
    for feed in ("north", "south"):
        (tmp_path / "zips" / feed).mkdir(parents=True)
        (tmp_path / "zips" / feed / "v7.tsv.zip").write_bytes(
            make_zip(export_members(**RECORDS))
        )
    assert (
        run("load-archives", "--output", tmp_path / "summary", source=tmp_path / "zips")
        == 0
    )
    summary = spark.read.parquet(str(tmp_path / "summary")).select(
        "feed", "version", "participants"
    )
    assert sorted(summary.collect()) == [("north", "v7", 6), ("south", "v7", 6)]


def test_sync_reads_one_directory_per_extracted_export(spark, run, tmp_path):
    for export_no, n_results in ((9, 2), (10, 7)):
        export_dir = tmp_path / "feeds" / "north" / str(export_no)
        export_dir.mkdir(parents=True)
        for name, text in export_members(
            **RECORDS | {"results": RECORDS["results"][:n_results]}
        ):
            (export_dir / name).write_text(text, encoding="utf-8")
    assert run("sync", "--output", tmp_path / "log", source=tmp_path / "feeds") == 0
    log = spark.read.parquet(str(tmp_path / "log")).collect()
    assert sorted(log) == [("north", 9, "initial", 1, 2), ("north", 10, "append", 4, 6)]


def test_truncated_download_is_refetched_then_loaded(spark, run, tmp_path):
    site = tmp_path / "site"
    site.mkdir()
    pages = {
        "good": "<a href=/1Z.tsv.zip>",
        "gone": "<a href=/2Z.tsv.zip>",
        "bare": "<p>Soon",
    }
    for name, html in pages.items():
        (site / name).write_text(html)
    feeds = (
        f'feeds.{name} = {{ base_url = "{site.as_uri()}", page_path = "/{name}" }}'
        for name in [*pages, "down"]
    )
    (tmp_path / "feeds.toml").write_text("\n".join(feeds))

    def run_and_get_statuses(command, attempt):
        report_path = tmp_path / f"report{attempt}"
        options = "--settings", tmp_path / "feeds.toml", "--output", report_path
        assert run(command, *options, source=tmp_path / "landing") == 0
        return dict(
            spark.read.parquet(str(report_path)).select("feed", "status").collect()
        )

    # The site and its truncated first download are simulated.
    archive = make_zip(export_members(**RECORDS))
    other_statuses = {"gone": "failed", "bare": "no_link", "down": "no_page"}
    attempts = [
        (archive[:-9], "landed"),
        (archive, "landed"),
        (archive, "landed_before"),
    ]
    for attempt, (payload, status) in enumerate(attempts):
        (site / "1Z.tsv.zip").write_bytes(payload)
        assert run_and_get_statuses("fetch", attempt) == {
            "good": status,
            **other_statuses,
        }
    other_statuses = {"gone": "not_landed", "bare": "no_link", "down": "no_link"}
    assert run_and_get_statuses("refresh", len(attempts)) == {
        "good": "loaded",
        **other_statuses,
    }


@pytest.mark.parametrize(
    "arguments, shown",
    [
        (["refresh", "--link-suffix", ".sql.zip"], "not_landed"),
        (["load-tails"], "Number_of_participants"),
        (["sync"], "initial"),
        (["stream", "versions"], "offered_versions"),
        (["query", "dim_puzzle"], "012"),
    ],
)
def test_commands_print_results(run, sample_dir, capsys, arguments, shown):
    assert run(*arguments, source=sample_dir) == 0
    assert shown in capsys.readouterr().out


def test_list_command_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_options_override_settings_file_and_errors_name_the_setting(
    tmp_path, settings_file
):
    settings = Settings.load(
        settings_file, {"file_prefix": "", "demonyms": None, "show": 5}
    )
    assert settings.manifest.results.file_name == "Results.tsv"
    assert settings.demonyms.endswith("demonyms.json")
    with pytest.raises(SettingsError, match="--database-url"):
        settings.need("database_url")
    (tmp_path / "typo.toml").write_text('warehose = "x"')
    with pytest.raises(SettingsError, match="warehose"):
        Settings.load(tmp_path / "typo.toml", {})
