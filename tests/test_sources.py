import json

import pytest

from starload.errors import MissingColumnsError
from starload.loads import staging
from starload.manifest import MANIFEST
from starload.sources import files, lookups, text
from tests.helpers import to_multiset, make_df
from tests.made_up import BOM, tsv, make_zip

PERSONS = MANIFEST.persons


def create_export_files_df(spark, *bodies):
    rows = [
        (index, "f", index, PERSONS.file_name, body)
        for index, body in enumerate(bodies)
    ]
    return make_df(spark, rows, "export_files")


def create_export_archives_df(spark, *payloads):
    rows = [
        (index, "f", "x/v1.tsv.zip", None, payload)
        for index, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, "export_archives")


def generate_person_rows(count):
    return [(f"p{i}", i, 'Łó"d\tź', "f") for i in range(1, count + 1)]


def test_fields_are_mapped_by_header_and_cast_strictly(spark):
    # The malformed lines are synthetic.
    body = BOM + "\r\n".join(
        [
            "",
            'gender\tnote\t"subid"\tid\tcountryId\tid',
            '"x ""q"" y"\t-\t +007 \t007\t"NA"\tsecond',
            "",
            " m\t-\t2147483648\tna",
            "f\t-\t1.0\t\tNone\tsecond\tsurplus",
            "f\t-\t٣",
        ]
    )
    files_df = create_export_files_df(spark, body).selectExpr("*", "0 AS n")
    records_df = files.read_records(files_df, PERSONS)
    assert sorted(records_df.select("ordinal", *PERSONS.column_names).collect()) == [
        (1, "007", 7, None, 'x "q" y'),
        (2, "na", None, None, " m"),
        (3, None, None, None, "f"),
        (4, None, None, None, "f"),
    ]
    lines_df = files.read_records(files_df, PERSONS, after_line="n").select(
        "line_no", "person_id"
    )
    assert sorted(lines_df.collect()) == [(3, "007"), (5, "na"), (6, None), (7, None)]


def test_records_are_numbered_across_blocks(spark):
    files_df = create_export_files_df(
        spark, tsv(PERSONS.headers, generate_person_rows(2500), "\r\n\n")
    )
    records_df = files.read_records(files_df, PERSONS).select("ordinal", "subid")
    assert sorted(records_df.collect()) == [(i, i) for i in range(1, 2501)]


@pytest.mark.parametrize("stored_lines", [0, 1, 3, 999, 1000, 1001, 1002, 2501, 9999])
def test_multi_block_file_is_read_from_any_line_offset(spark, stored_lines):
    files_df = create_export_files_df(
        spark, tsv(PERSONS.headers, generate_person_rows(2500))
    )
    files_df = files_df.selectExpr("*", f"{stored_lines} AS n")
    records_df = files.read_records(files_df, PERSONS, after_line="n").select(
        "line_no", "subid"
    )
    expected = [(i + 1, i) for i in range(max(stored_lines, 1), 2501)]
    assert sorted(records_df.collect()) == expected


def test_files_with_missing_columns_are_reported_and_skipped(spark, store):
    files_df = create_export_files_df(
        spark, "", "id\tgender\np\tf", tsv(PERSONS.headers, generate_person_rows(1))
    )
    assert staging.scan_files(store, files_df, PERSONS).select("file_id").collect() == [
        (2,)
    ]
    report_df = store.read(staging.UNREADABLE_FILES).select(
        "file_id", "missing_columns"
    )
    assert sorted(report_df.collect()) == [
        (0, "countryId,gender,id,subid"),
        (1, "countryId,subid"),
    ]


def test_reingestion_stages_only_new_exports(spark, store):
    files_df = create_export_files_df(
        spark, *(tsv(PERSONS.headers, generate_person_rows(count)) for count in (1, 2))
    )
    for batch_df in (files_df.filter("export_no = 0"), files_df, files_df):
        staging.ingest_exports(store, batch_df, [PERSONS, MANIFEST.results])
    staged_df = store.read(staging.staging_table(PERSONS)).select(
        "export_no", "ordinal", "person_id"
    )
    assert sorted(staged_df.collect()) == [(0, 1, "p1"), (1, 1, "p1"), (1, 2, "p2")]
    assert store.read(staging.INGEST_REPORT).count() == 4


def test_corrupt_archives_are_skipped_with_error_reason(spark, store):
    # All archives but the first are deliberately corrupted for this test.
    valid_zip = make_zip(
        [("d/", ""), ("d/a", "old"), ("empty", ""), ("d/a", BOM + "1\r\n\r2\n3")]
    )
    crc_offset = valid_zip.rindex(b"PK\x01\x02") + 16
    payloads = [
        valid_zip,
        valid_zip[:-30],
        valid_zip[:crc_offset] + b"\0\0\0\0" + valid_zip[crc_offset + 4 :],
        make_zip([("fine", "a"), ("latin", "é".encode("latin-1"))]),
        b"",
    ]
    lines_df = staging.expand_archives(
        store, create_export_archives_df(spark, *payloads)
    )
    expected = [
        (0, "d/a", line_no, line)
        for line_no, line in enumerate([BOM + "1", "", "2", "3"], 1)
    ]
    assert sorted(lines_df.collect()) == expected
    errors = dict(
        store.read(staging.UNREADABLE_ARCHIVES).select("archive_id", "damage").collect()
    )
    assert errors.keys() == {1, 2, 3, 4}
    assert "CRC" in errors[2] and "utf-8" in errors[3]


@pytest.mark.parametrize("skipped", [0, 1, 4321, 6000])
def test_record_order_is_preserved_across_input_splits(
    spark, tmp_path, configure, skipped
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    persons = generate_person_rows(6000)
    path = tmp_path / PERSONS.file_name
    path.write_bytes((BOM + "\n" + tsv(PERSONS.headers, persons, "\r\n\n")).encode())
    records_df = text.read_text_records(spark, str(path), PERSONS, skipped)
    assert sorted(records_df.collect()) == [
        (person[1], *person) for person in persons[skipped:]
    ]


@pytest.mark.parametrize("skipped", [0, 9, 10, 99, 119, 500])
def test_part_files_are_read_in_natural_sort_order(spark, tmp_path, skipped):
    persons = generate_person_rows(119)
    lines = tsv(PERSONS.headers, persons).splitlines(keepends=True)
    (tmp_path / "my piece 0").touch()
    for part_index in range(12):
        content = "".join(lines[part_index * 10 : part_index * 10 + 10])
        (tmp_path / f"my piece {part_index + 1}").write_text(content, encoding="utf-8")
    records_df = text.read_text_records(spark, str(tmp_path), PERSONS, skipped)
    assert sorted(records_df.collect()) == [
        (person[1], *person) for person in persons[skipped:]
    ]


def test_scan_drops_header_but_keeps_identical_data_rows(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    persons = [PERSONS.headers, *generate_person_rows(2000), PERSONS.headers]
    (tmp_path / PERSONS.file_name).write_text(
        BOM + tsv(PERSONS.headers, persons), encoding="utf-8"
    )
    expected = generate_person_rows(2000) + [("id", None, "countryId", "gender")] * 2
    records_df = text.TextFiles(spark, str(tmp_path), [PERSONS]).records()[PERSONS.name]
    assert to_multiset(records_df.drop("line_no")) == to_multiset(expected)


def test_large_file_or_archive_is_parsed_in_parallel(spark, store, many_tasks):
    def count_partitions(df):
        return df.selectExpr("spark_partition_id()").distinct().count()

    # An RDD-backed DataFrame has no size statistics, so Spark assumes it is very large.
    def drop_size_stats(df):
        return spark.createDataFrame(df.rdd, df.schema)

    body = tsv(PERSONS.headers, generate_person_rows(50_000))
    assert (
        count_partitions(
            files.read_records(
                drop_size_stats(create_export_files_df(spark, body)), PERSONS
            )
        )
        == 8
    )
    archive_df = drop_size_stats(
        create_export_archives_df(spark, make_zip([(PERSONS.file_name, body)]))
    )
    assert count_partitions(staging.expand_archives(store, archive_df)) == 8


@pytest.mark.parametrize("content", ["", "id\tsubid\tgender\n"])
def test_text_file_with_missing_column_raises(spark, tmp_path, content):
    (tmp_path / "persons").write_text(content)
    with pytest.raises(MissingColumnsError, match="countryId"):
        text.read_text_records(spark, str(tmp_path / "persons"), PERSONS)


def test_lookup_entries_require_single_valid_json_object(spark):
    # The malformed JSON bodies are synthetic.
    valid = json.dumps({"a": "é\n", "A": None}, indent=1)
    malformed = [
        valid[:-1],
        valid + "]",
        valid + ",{}",
        valid + ',{"end":""}]',
        "{'a':'b'}",
        "null",
        "",
    ]
    files_df = make_df(
        spark,
        [(str(n), body) for n, body in enumerate([valid, *malformed])],
        "lookup_files",
    )
    assert to_multiset(lookups.lookup_entries(files_df)) == to_multiset(
        [("0", "a", "é\n"), ("0", "A", None)]
    )
