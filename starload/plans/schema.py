"""The warehouse star schema: five dimensions and one fact table."""

from starload.storage.table import Table

MEASURE = "Number_of_participants"
GRAIN = ("Competition_id", "Localization_id", "Puzzle_id", "Nationality_id", "Time_id")
HOST_GRAIN = ("Competition_id", "Localization_id", "Puzzle_id", "Country_id", "Time_id")

COMPETITIONS = Table("Competitions", {"Id": "string", "Name": "string"}, key=("Id",))
PUZZLE = Table("Puzzle", {"Id": "string", "Name": "string"}, key=("Id",))
TIME = Table(
    "Time",
    {"Id": "string", "Date_day": "int", "Date_month": "int", "Date_year": "int"},
    key=("Id",),
    required=("Date_day", "Date_month", "Date_year"),
)
LOCALIZATION = Table(
    "Localization",
    {"Id": "string", "City": "string", "Country": "string", "Continent": "string"},
    key=("Id",),
    required=("City",),
)
NATIONALITY = Table(
    "Nationality",
    {"Id": "string", "Name": "string", "Continent": "string"},
    key=("Id",),
    required=("Continent",),
)
ATTENDANCE = Table(
    "Attendance",
    {**dict.fromkeys(GRAIN, "string"), MEASURE: "bigint"},
    required=(*GRAIN, MEASURE),
)

DIMENSIONS = (COMPETITIONS, PUZZLE, TIME, LOCALIZATION, NATIONALITY)
STAR = (*DIMENSIONS, ATTENDANCE)

# The dimension referenced by each foreign key. Loads allow orphan rows; an audit reports them.
FOREIGN_KEYS = {
    "Competition_id": COMPETITIONS,
    "Localization_id": LOCALIZATION,
    "Puzzle_id": PUZZLE,
    "Nationality_id": NATIONALITY,
    "Time_id": TIME,
}

# Declared length of each string column. Loads do not truncate longer values; an audit reports them.
DECLARED_LENGTHS = {
    "Competitions": {"Id": 30, "Name": 60},
    "Puzzle": {"Id": 30, "Name": 40},
    "Time": {"Id": 30},
    "Localization": {"Id": 100, "City": 50, "Country": 50, "Continent": 30},
    "Nationality": {"Id": 30, "Name": 50, "Continent": 30},
    "Attendance": {**dict.fromkeys(GRAIN, 30), "Localization_id": 50},
}
