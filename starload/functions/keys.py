"""Column expressions for dimension keys and labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions import ColumnOrName, as_column

# Everything but Unicode letters and numbers, '_', Unicode whitespace and '-'. The classes are
# explicit because Java's \w and \s cover ASCII only, and their Unicode forms keep combining marks.
_NON_SLUG_PATTERN = r"[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x85-]"


def slugify(text: ColumnOrName) -> Column:
    """Replace spaces with '_' and drop punctuation, symbols and marks: 'A b-c!' gives 'A_b-c'."""
    return F.regexp_replace(F.translate(text, " ", "_"), _NON_SLUG_PATTERN, "")


def place_key(city: ColumnOrName, country: ColumnOrName) -> Column:
    """Return a key such as 'st_louis_usa', or null if either part is null."""
    return slugify(F.lower(F.concat(city, F.lit("_"), country)))


def date_key(day: ColumnOrName, month: ColumnOrName, year: ColumnOrName) -> Column:
    """Return a key such as '3_6_2023', or null if any part is null. The date is not validated."""
    separator = F.lit("_")
    return F.concat(day, separator, month, separator, year)


def key_year(key: ColumnOrName) -> Column:
    """Return the year of a date key."""
    return F.substring_index(key, "_", -1).cast("int")


def key_month(key: ColumnOrName) -> Column:
    """Return the month of a date key."""
    return F.substring_index(F.substring_index(key, "_", 2), "_", -1).cast("int")


def calendar_date(day: ColumnOrName, month: ColumnOrName, year: ColumnOrName) -> Column:
    """Return the date if the parts form a valid Gregorian date in years 1 to 9999, else null."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(as_column(year).between(1, 9999), midnight.cast("date"))


def suffix_label(
    text: ColumnOrName, suffix: str, overrides: Mapping[str, str] | None = None
) -> Column:
    """Append `suffix` to the text, or use the label from `overrides` on an exact match."""
    label = F.concat(text, F.lit(suffix))
    for value, replacement in (overrides or {}).items():
        label = F.when(as_column(text) == value, replacement).otherwise(label)
    return label
