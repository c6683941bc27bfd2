"""A small synthetic export and its expected warehouse tables, computed by hand."""

from starload.manifest import MANIFEST
from starload.sources.export import Export
from tests.helpers import make_df

RECORDS = {
    "competitions": [
        ("Lodz23", "Łódź Open", "Łódź", "Poland", 2023, 6, 3),
        ("StLouisB23", "St. Louis B", "St. Louis, Missouri", "USA", 2023, 6, 3),
        ("StLouisA23", "St. Louis A", "St Louis Missouri", "USA", 2023, 1, 14),
        ("Sampa22", "Sampa Open", "São Paulo", "Brazil", 2022, 12, 10),
        ("NoCity21", "No City", None, "Poland", 2021, 2, 7),
        ("Deep20", "Deep Open", "Poseidonia", "Atlantis", 2020, 3, 1),
    ],
    "puzzle_events": [
        ("333", "3x3x3 Cube"),
        ("333bf", "3x3x3 Blindfolded"),
        ("minx", None),
    ],
    "countries": [
        ("Poland", "_Europe", "Poland"),
        ("USA", "_North America", "United States"),
        ("Brazil", "_South America", "Brazil"),
        ("XW", "_Multiple", "Multiple Countries"),
        ("Atlantis", "_Sea", "Atlantis"),
    ],
    "continents": [
        ("_Europe", "Europe"),
        ("_North America", "North America"),
        ("_South America", "South America"),
        ("_Multiple", "Multiple Continents"),
    ],
    "results": [
        ("Lodz23", "333", "p1", "Poland"),
        ("Lodz23", "333", "p2", "Poland"),
        ("Lodz23", "333", "p1", "Poland"),
        ("Lodz23", "333", "p3", "USA"),
        ("StLouisB23", "333bf", "p3", "USA"),
        ("Sampa22", "minx", "p4", "Brazil"),
        ("Sampa22", "333", "p5", None),
    ],
    "persons": [("p1", 1, "Poland", "f")],
}
DEMONYMS = {"Poland": "Polish", "USA": "American", "Brazil": "Brazilian"}

WAREHOUSE = {
    "Competitions": [
        ("Lodz23", "Łódź Open"),
        ("StLouisB23", "St. Louis B"),
        ("StLouisA23", "St. Louis A"),
        ("Sampa22", "Sampa Open"),
        ("Deep20", "Deep Open"),
    ],
    "Puzzle": [("333", "3x3x3 Cube"), ("333bf", "3x3x3 Blindfolded")],
    "Time": [
        ("3_6_2023", 3, 6, 2023),
        ("14_1_2023", 14, 1, 2023),
        ("10_12_2022", 10, 12, 2022),
        ("7_2_2021", 7, 2, 2021),
        ("1_3_2020", 1, 3, 2020),
    ],
    "Localization": [
        ("łódź_poland", "Łódź", "Poland", "Europe"),
        (
            "st_louis_missouri_united_states",
            "St. Louis, Missouri",
            "United States",
            "North America",
        ),
        ("são_paulo_brazil", "São Paulo", "Brazil", "South America"),
    ],
    "Nationality": [
        ("Poland", "Polish", "Europen"),
        ("United States", None, "North American"),
        ("Brazil", "Brazilian", "South American"),
        ("Multiple Countries", None, "Multiple"),
    ],
    "Attendance": [
        ("Lodz23", "łódź_poland", "333", "Poland", "3_6_2023", 3),
        ("Lodz23", "łódź_poland", "333", "USA", "3_6_2023", 1),
        ("StLouisB23", "st_louis_missouri_usa", "333bf", "USA", "3_6_2023", 1),
        ("Sampa22", "são_paulo_brazil", "minx", "Brazil", "10_12_2022", 1),
    ],
}


def parsed_rows(export_numbers=None, **overrides):
    """Return input rows by table. `export_numbers` lists, per table, each row's first export."""
    tables = {}
    for name, table in MANIFEST._asdict().items():
        records = overrides.get(name, RECORDS[name])
        row_export_numbers = (export_numbers or {}).get(name, [1] * len(records))
        tables[name] = [
            dict(
                zip(table.column_names, record),
                row_id=row_id,
                export_no=row_export_numbers[row_id],
            )
            for row_id, record in enumerate(records)
        ]
    return tables


def demonyms(spark):
    return make_df(spark, DEMONYMS.items(), "lookup_key string, lookup_value string")


def export(spark, export_numbers=None, **overrides):
    """Return the export with its rows reversed, so ordering must rely on row_id."""
    tables = parsed_rows(export_numbers, **overrides)
    return Export(
        *(make_df(spark, rows[::-1], name) for name, rows in tables.items()),
        demonyms(spark)
    )
