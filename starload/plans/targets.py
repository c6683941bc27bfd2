"""Target mappings that rename star schema tables and columns or select a subset of columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starload.errors import SettingsError
from starload.plans import facts
from starload.plans.schema import ATTENDANCE, HOST_GRAIN, MEASURE, STAR
from starload.plans.star import build_table
from starload.sources.export import Export
from starload.storage.table import Table


@dataclass(frozen=True)
class Target:
    """Output mapping for one star schema table. `keep` and `rename` use its standard column names.

    A dimension must include its Id, and the fact table its measure. The selected fact keys define
    the grain and may include the host's Country_id.
    """

    standard: Table
    name: str | None = None
    keep: Sequence[str] | None = None
    rename: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if unknown_columns := sorted({*self._kept, *self.rename} - self._types.keys()):
            raise SettingsError(
                f"{self.standard.name} has no column {', '.join(unknown_columns)}"
            )
        (mandatory_column,) = self.standard.key or [MEASURE]
        if mandatory_column not in self._kept:
            raise SettingsError(f"{self.standard.name} must keep {mandatory_column}")
        if len({self.stored_name(name).lower() for name in self._kept}) < len(
            self._kept
        ):
            raise SettingsError(
                f"two columns of {self.standard.name} would have the same name"
            )

    @property
    def is_fact(self) -> bool:
        return self.standard is ATTENDANCE

    @property
    def _types(self) -> dict[str, str]:
        return (
            dict.fromkeys(HOST_GRAIN if self.is_fact else (), "string")
            | self.standard.columns
        )

    @property
    def _kept(self) -> list[str]:
        return list(self.standard.columns if self.keep is None else self.keep)

    def stored_name(self, column: str) -> str:
        return self.rename.get(column, column)

    @property
    def table(self) -> Table:
        required = (
            name
            for name in self._kept
            if self.is_fact or name in self.standard.required
        )
        return Table(
            self.name or self.standard.name,
            {self.stored_name(name): self._types[name] for name in self._kept},
            key=tuple(map(self.stored_name, self.standard.key)),
            required=tuple(map(self.stored_name, required)),
        )

    def rows(self, export: Export, *, conformed: bool = False) -> DataFrame:
        """Build the rows of `table` from an export."""
        if self.is_fact:
            grain = [name for name in self._kept if name != MEASURE]
            df = facts.attendance(export.results, export.competitions, grain=grain)
        else:
            df = build_table(export, self.standard.name, conformed=conformed)
        return df.select(self._kept).toDF(*self.table.columns)


STANDARD_TARGETS = tuple(map(Target, STAR))
