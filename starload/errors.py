"""User-correctable errors, as opposed to internal failures in Spark or this library."""


class LoadError(ValueError):
    """A job can't run with the given settings, input or warehouse."""


class SettingsError(LoadError):
    """A setting is unknown, or a required setting is missing."""


class SourceError(LoadError):
    """An input can't be loaded in its current form."""


class MissingColumnsError(SourceError):
    """A source is missing required columns."""

    def __init__(self, source: str, missing_columns: list[str]):
        super().__init__(
            f"{source} lacks the wanted columns {', '.join(missing_columns)}"
        )


class WarehouseError(LoadError):
    """The warehouse state is incompatible with the job."""
