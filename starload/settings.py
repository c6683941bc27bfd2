"""Run settings, loaded from a TOML file and the command line."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from pathlib import Path

from starload.errors import SettingsError
from starload.manifest import MANIFEST, Manifest, SourceTable, RequiredColumn
from starload.plans.schema import STAR
from starload.plans.targets import Target
from starload.sources.pages import EXPORT_LINK_SUFFIX


@dataclass(frozen=True)
class Settings:
    """A job's input and output locations and export file format.

    `feeds` maps a feed name to the base_url of its site and the page_path of its download page.
    `columns` maps a source table name to a {column name: header} mapping. An existing column name
    overrides that column's header; a new name adds a required string column.
    `tables` maps a warehouse table to its `Target` options (name, keep, rename) for full loads.
    """

    source: str | None = None
    warehouse: str | None = None
    database_url: str | None = None
    demonyms: str | None = None
    link_suffix: str = EXPORT_LINK_SUFFIX
    file_prefix: str = SourceTable.file_prefix
    extension: str = SourceTable.extension
    separator: str = SourceTable.separator
    conformed_keys: bool = False
    feeds: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    tables: Mapping[str, Mapping[str, object]] = field(default_factory=dict)
    database_connections: int = 8
    database_properties: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | None, overrides: Mapping[str, object]) -> "Settings":
        """Load the TOML file, if given, and apply non-None overrides of known settings."""
        names = {setting.name for setting in fields(cls)}
        file_values = (
            tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        )
        if unknown := sorted(file_values.keys() - names):
            raise SettingsError(f"{path} has unknown settings: {', '.join(unknown)}")
        override_values = {
            name: overrides[name] for name in names if overrides.get(name) is not None
        }
        return cls(**file_values | override_values)

    def need(self, name: str) -> str:
        """Return a required setting, raising `SettingsError` if it is unset."""
        if (value := getattr(self, name)) is None:
            raise SettingsError(
                f"give --{name.replace('_', '-')}, or {name} in the settings file"
            )
        return value

    @property
    def manifest(self) -> Manifest:
        if unknown := sorted(self.columns.keys() - {table.name for table in MANIFEST}):
            raise SettingsError(
                f"there are no source tables called {', '.join(unknown)}"
            )
        if len(self.separator) != 1:
            raise SettingsError("the separator must be a single character")
        tables = (
            _with_headers(table, self.columns.get(table.name, {})) for table in MANIFEST
        )
        return Manifest(*tables).with_layout(
            file_prefix=self.file_prefix,
            extension=self.extension,
            separator=self.separator,
        )

    @property
    def targets(self) -> list[Target]:
        if unknown := sorted(self.tables.keys() - {table.name for table in STAR}):
            raise SettingsError(
                f"there are no warehouse tables called {', '.join(unknown)}"
            )
        if any(
            options.keys() - {"name", "keep", "rename"}
            for options in self.tables.values()
        ):
            raise SettingsError("a table's settings are name, keep and rename")
        targets = [Target(table, **self.tables.get(table.name, {})) for table in STAR]
        if len({target.table.name.lower() for target in targets}) < len(targets):
            raise SettingsError("two warehouse tables would have the same name")
        return targets


def _with_headers(table: SourceTable, headers: Mapping[str, str]) -> SourceTable:
    columns = {column.name: column for column in table.columns}
    for name, header in headers.items():
        columns[name] = RequiredColumn(
            name, header, table.column_types.get(name, "string")
        )
    return replace(table, columns=tuple(columns.values()))
