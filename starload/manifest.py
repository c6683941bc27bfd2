"""Definitions of an export's source files and the columns loaded from each."""

from dataclasses import dataclass, replace
from typing import NamedTuple


@dataclass(frozen=True)
class RequiredColumn:
    """A required source column: its parsed name, file header and data type."""

    name: str
    header: str
    dtype: str = "string"


@dataclass(frozen=True)
class SourceTable:
    """A delimited text file in an export."""

    name: str
    columns: tuple[RequiredColumn, ...]
    file_prefix: str = "export_"
    extension: str = ".tsv"
    separator: str = "\t"

    @property
    def file_name(self) -> str:
        return self.file_prefix + self.name + self.extension

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def column_types(self) -> dict[str, str]:
        return {column.name: column.dtype for column in self.columns}

    @property
    def headers(self) -> list[str]:
        return [column.header for column in self.columns]


class Manifest(NamedTuple):
    """The six source tables, by parsed table name. All use the same separator."""

    competitions: SourceTable
    puzzle_events: SourceTable
    countries: SourceTable
    continents: SourceTable
    results: SourceTable
    persons: SourceTable

    def with_layout(self, **layout: str) -> "Manifest":
        """Return a copy with file_prefix, extension or separator overridden for every table."""
        return Manifest(*(replace(table, **layout) for table in self))


# The table names and headers that publishers use in their exports.
MANIFEST = Manifest(
    competitions=SourceTable(
        "Competitions",
        (
            RequiredColumn("competition_id", "id"),
            RequiredColumn("competition_name", "name"),
            RequiredColumn("city_name", "cityName"),
            RequiredColumn("country_id", "countryId"),
            RequiredColumn("start_year", "year", "int"),
            RequiredColumn("start_month", "month", "int"),
            RequiredColumn("start_day", "day", "int"),
        ),
    ),
    puzzle_events=SourceTable(
        "Events",
        (
            RequiredColumn("event_id", "id"),
            RequiredColumn("event_name", "name"),
        ),
    ),
    countries=SourceTable(
        "Countries",
        (
            RequiredColumn("country_id", "id"),
            RequiredColumn("continent_id", "continentId"),
            RequiredColumn("country_name", "name"),
        ),
    ),
    continents=SourceTable(
        "Continents",
        (
            RequiredColumn("continent_id", "id"),
            RequiredColumn("continent_name", "name"),
        ),
    ),
    results=SourceTable(
        "Results",
        (
            RequiredColumn("competition_id", "competitionId"),
            RequiredColumn("event_id", "eventId"),
            RequiredColumn("person_id", "personId"),
            RequiredColumn("person_country_id", "personCountryId"),
        ),
    ),
    persons=SourceTable(
        "Persons",
        (
            RequiredColumn("person_id", "id"),
            RequiredColumn("subid", "subid", "int"),
            RequiredColumn("country_id", "countryId"),
            RequiredColumn("gender", "gender"),
        ),
    ),
)
