"""A small synthetic dataset with an unusually high proportion of edge cases.

All data is generated for the tests, including the corrupt archives and malformed files.
"""

import io
import random
import warnings
import zipfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from starload.manifest import MANIFEST
from starload.sources.tables import INPUT_SCHEMAS
from tests.helpers import make_arrow_table

BOM = "\N{BYTE ORDER MARK}"

CITIES = [
    "Łódź",
    "Lódź",
    "Lodź",
    "Lodz",
    "St. Louis",
    "St Louis",
    "st louis",
    "İzmir",
    "北京",
    "ΟΔΟΣ",
    "Sa\N{COMBINING TILDE}o\N{NO-BREAK SPACE}Paulo",
    "Dice 🎲²",
    'The "Q"\tTown',
    "",
    "Long" * 30,
]
COUNTRIES = [
    ("Poland", "_Europe", "Poland"),
    ("Poland", "_Asia", "Polska"),
    ("USA", "_America", "United States"),
    ("USA", "_America", "United States"),
    ("XW", "_Several", "Multiple Countries"),
    ("Atlantis", "_Sea", "Atlantis"),
    ("Nameless", "_Europe", None),
    ("Greece", "_Europe", "Greece"),
    (None, "_Europe", "Idless"),
    ("Far", "_Unnamed", "Far"),
]
CONTINENTS = [
    ("_Europe", "Europe"),
    ("_America", "North America"),
    ("_America", "America"),
    ("_Asia", "Asia"),
    ("_Several", "Multiple Continents"),
    ("_Unnamed", None),
    (None, "Nowhere"),
]
PUZZLES = [
    ("012", "Orb"),
    ("12", "Gear"),
    ("cube", None),
    ("cube", "Cube"),
    (None, "Lost"),
    ("", ""),
]
LOOKUP_FILES = [
    (
        "demonyms.json",
        '{"Poland": "Pole",\n "USA": "American", "Poland": "Polish", "Greece": null}',
    ),
    ("cut.json", '{"Poland": "Polish", "USA'),
    ("list.json", '[{"Poland": "Polish"}]'),
    ("two.json", '{"a": "b"} {"c": "d"}'),
    ("escaped.json", r'{"Caf\u00e9 \"X\"": "a\tb", "": ""}'),
]

_COUNTRY_IDS = ["Poland"] * 4 + [
    "USA",
    "Greece",
    "XW",
    "Atlantis",
    "Nameless",
    "poland",
    "USA ",
]
_PUZZLE_IDS = ["012", "012", "12", "cube", "clock", "", "NA"]
_START = datetime(2024, 1, 1)


def make_zip(members):
    """Return a ZIP archive of (name, text or bytes) members. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def tsv(headers, records, line_end="\n"):
    """Serialize records as TSV, quoting fields where needed."""

    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or "\t" in text else text
        )

    return "".join(
        "\t".join(map(format_field, row)) + line_end for row in [headers, *records]
    )


def export_members(manifest=MANIFEST, **records):
    """Return (file name, text) pairs for all six tables. Tables without records are header-only."""
    return [
        (table.file_name, tsv(table.headers, records.get(name, [])))
        for name, table in manifest._asdict().items()
    ]


def write_tables(output_dir, tables):
    """Write all input tables to `output_dir` as Parquet. Tables missing from `tables` are empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def _inject_nulls(rng, values, null_rate=0.05):
    return tuple(None if rng.random() < null_rate else value for value in values)


def _generate_competition(rng, n_competitions):
    year = rng.choice([2020, 2021, 2022, 2023, 2023, 2024] * 3 + [0, -5, 12000])
    month = rng.choice([1, 2, 2, 6, 9, 12, 12, 0, 13])
    day = rng.choice([1, 3, 3, 28, 30])
    name = rng.choice(["Open", "Grand Final!", " Cup ", "A rather long name " * 4])
    location = rng.choice(CITIES), rng.choice(_COUNTRY_IDS)
    return _inject_nulls(
        rng,
        (f"c{rng.randrange(n_competitions)}", name, *location, year, month, day),
        0.03,
    )


def _generate_result(rng, n_competitions, n_persons):
    competition_id = rng.choice(
        ["c1", *(f"c{rng.randrange(n_competitions + 2)}" for _ in range(2))]
    )
    person_id = rng.choice(["p1", *(f"p{rng.randrange(n_persons)}" for _ in range(2))])
    return _inject_nulls(
        rng,
        (competition_id, rng.choice(_PUZZLE_IDS), person_id, rng.choice(_COUNTRY_IDS)),
    )


def _generate_person(rng, n_persons):
    record = f"p{rng.randrange(n_persons)}", rng.randint(1, 3), rng.choice(_COUNTRY_IDS)
    return _inject_nulls(rng, (*record, rng.choice("mmfoF")), 0.1)


def _generate_parsed_export(rng):
    def build_rows(table, records):
        row_ids = rng.sample(range(-300_000, 300_000), len(records))
        return [
            dict(zip(table.column_names, record))
            | {
                "row_id": row_id,
                "export_no": rng.choice([-1, 0, 5]),
                "best": rng.randint(-2, 40),
            }
            | {"average": row_id if row_id % 5 else None}
            for row_id, record in zip(row_ids, records)
        ]

    return {
        "competitions": build_rows(
            MANIFEST.competitions, [_generate_competition(rng, 60) for _ in range(70)]
        ),
        "results": build_rows(
            MANIFEST.results, [_generate_result(rng, 60, 40) for _ in range(1200)]
        ),
        "persons": build_rows(
            MANIFEST.persons, [_generate_person(rng, 40) for _ in range(60)]
        ),
        "countries": build_rows(MANIFEST.countries, COUNTRIES),
        "continents": build_rows(MANIFEST.continents, CONTINENTS),
        "puzzle_events": build_rows(MANIFEST.puzzle_events, PUZZLES),
    }


def _render_dirty_table(rng, table, records):
    """Serialize a table as TSV with random column order and occasional formatting defects."""
    column_order = rng.sample(range(len(table.headers) + 1), len(table.headers) + 1)
    if rng.random() < 0.03:
        column_order.remove(0)
    rows = [
        [(*row, "extra")[index] for index in column_order]
        for row in [table.headers, *records]
    ]
    line_end = rng.choice(["\n", "\n", "\r\n", "\r"])
    text = tsv(rows[0], rows[1:], line_end)
    dirty_variants = [
        BOM + text,
        BOM + line_end + text,
        text.removesuffix(line_end),
        text.replace(line_end, line_end * 2, 2),
    ]
    return rng.choices(
        [text, *dirty_variants, text + "NULL\t 7 \t+8", ""], [20, 4, 4, 4, 4, 1, 1]
    )[0]


def _generate_snapshots(rng):
    """Yield a feed's successive exports as lists of (file name, text)."""
    n_competitions = rng.choice([6, 25])
    records = {
        "competitions": [],
        "results": [],
        "persons": [_generate_person(rng, 9) for _ in range(4)],
        "countries": rng.sample(COUNTRIES, 5),
        "continents": rng.sample(CONTINENTS, 5),
        "puzzle_events": PUZZLES,
    }
    for _ in range(rng.randint(1, 6)):
        change_type = rng.choice(["append"] * 4 + ["nothing", "edit", "remove"])
        if change_type == "append" or not records["results"]:
            records["competitions"] += [
                _generate_competition(rng, n_competitions)
                for _ in range(rng.randint(0, 4))
            ]
            records["results"] += [
                _generate_result(rng, n_competitions, 9)
                for _ in range(rng.randint(0, 40))
            ]
        elif change_type == "edit":
            records["results"][0] = _generate_result(rng, n_competitions, 9)
        elif change_type == "remove":
            del records[rng.choice(["results", "competitions"])][-1:]
        members = [
            (table.file_name, _render_dirty_table(rng, table, records[name]))
            for name, table in MANIFEST._asdict().items()
            if rng.random() > 0.02
        ]
        extra_files = [
            "export_results.tsv",
            "export_OldResults.tsv",
            "a.b/.tsv",
            "..x",
            "README.md",
        ]
        yield members + [
            (name, rng.choice(["", "\n", "a\tb"]))
            for name in rng.sample(extra_files, 2)
        ]


def _generate_page(rng, paths):
    decoy_path = "/dl/export0_0Z.tsv.zip"
    anchor_templates = [
        '<a href="{}">',
        "<A class=x HREF = '{}'>",
        "<a\nhref={}>",
        '<a title="a>b" href="{}">',
    ]
    noise = [
        f'<!-- <a href="{decoy_path}"> -->',
        f"<script>show('<a href={decoy_path}>')</script>",
        f'<area href="{decoy_path}"><a data-href="{decoy_path}">',
        f'<a href="{decoy_path} "><a href=""><a href="?a=1&amp;lt;b&#x41;&#66;">',
    ]
    links = [
        rng.choice(anchor_templates).format(path.replace("_", "&#95;"))
        for path in paths
    ]
    return "".join(rng.sample(noise, 2) + links)


def _generate_feeds(rng):
    tables = {
        "export_files": [],
        "export_archives": [],
        "index_pages": [],
        "load_history": [],
    }
    ids = iter(rng.sample(range(100_000), 5000))

    def add_row(table_name, *values):
        tables[table_name].append((next(ids), *values))

    def generate_timestamp():
        return _START + timedelta(days=rng.randrange(3))

    for feed_index in range(30):
        feed, paths = f"feed{feed_index}", []
        for snapshot_index, members in enumerate(_generate_snapshots(rng)):
            paths.append(f"/v1.2/export{snapshot_index}_2024Z.tsv.zip")
            if feed_index % 2:
                for name, text in members:
                    add_row("export_files", feed, snapshot_index * 2 - 1, name, text)
                continue
            valid_zip = make_zip(members)
            for _ in range(rng.choice([1, 1, 2])):
                payload = rng.choice(
                    [valid_zip] * 8 + [valid_zip[:-9], b"<html>Not found</html>"]
                )
                add_row(
                    "export_archives",
                    feed,
                    f"https://{feed}.example{paths[-1]}",
                    generate_timestamp(),
                    payload,
                )
        for _ in range(0 if feed_index % 2 else 4):
            linked_paths = rng.choices(
                [*paths * 3, "/never_landedZ.tsv.zip"], k=rng.choice([0, 1, 2, 2, 2])
            )
            html = _generate_page(rng, linked_paths) if rng.random() > 0.05 else None
            add_row(
                "index_pages",
                feed,
                generate_timestamp(),
                f"https://{feed}.example",
                html,
            )
        for _ in range(rng.choice([0, 6, 12])):
            version = rng.choice(
                [None, "export0_2024Z", "export1_2024Z", "export9_2024Z"]
            )
            table = rng.choice(
                ["Results", "Results", "Competitions", "Persons", "results"]
            )
            add_row(
                "load_history",
                rng.choice([feed] * 9 + ["closed"]),
                generate_timestamp(),
                version,
                table,
                rng.randrange(30),
            )
    tables["load_history"] += tables["load_history"][:10]
    return tables


def generate_edge_case_tables(seed):
    """Return the rows of all input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        **_generate_parsed_export(rng),
        **_generate_feeds(rng),
        "lookup_files": LOOKUP_FILES,
    }
