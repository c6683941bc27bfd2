"""Column expressions for parsing delimited text.

Spark's CSV source applies one schema to all files by position. Column order varies between
exports, so each file's header is mapped to an array of positions used to select its fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions import ColumnOrName, as_column

# Field values treated as null (exact match).
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_OPEN_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'


def _escape_separator(separator: str) -> str:
    """Regex-escape a separator only if needed, since Java splits fastest on a plain character."""
    return "\\" + separator if separator in "\\.$|()[]{}^?*+-&" else separator


def split_fields(
    line: ColumnOrName, separator: str = "\t", limit: Column | int = -1
) -> Column:
    """Split a line into fields. Quoted fields may contain separators and doubled quotes.

    With a `limit`, only the first `limit - 1` fields are reliable.
    """
    line = as_column(line)
    sep_pattern = _escape_separator(separator)
    # CR and LF never occur in a line, so they are safe sentinels. Each field is first rewritten as
    # "<content if quoted> CR <content if unquoted> LF", then quotes before the CR are unescaped.
    field_pattern = f'(?:"((?:[^"]++|"")*+)"|([^{sep_pattern}]*+)){sep_pattern}'
    with_sentinels = F.regexp_replace(
        F.concat(line, F.lit(separator)), field_pattern, "$1\r$2\n"
    )
    unquoted = F.regexp_replace(with_sentinels, r'"(")|\r([^\n]*+)|\n\z', "$1$2")
    plain_fields = F.split(line, F.lit(sep_pattern), limit)
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(plain_fields)


def split_multiline_fields(record: ColumnOrName, separator: str = "\t") -> Column:
    """Split a record whose quoted fields may contain line breaks. Slower than `split_fields`."""
    sep_pattern = _escape_separator(separator)
    terminated = F.concat(record, F.lit(separator))

    def unquote(field: Column) -> Column:
        content = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.rlike(rf'\A{_OPEN_QUOTED_FIELD_PATTERN}"\z'), content
        ).otherwise(field)

    fields = F.regexp_extract_all(
        terminated,
        F.lit(f'({_OPEN_QUOTED_FIELD_PATTERN}"|[^{sep_pattern}]*+){sep_pattern}'),
    )
    return F.transform(fields, unquote)


def ends_inside_quotes(line: ColumnOrName, separator: str = "\t") -> Column:
    """Check whether a line ends in an unterminated quoted field.

    Only a quote at the start of a field counts as an opening quote.
    """
    sep_pattern = _escape_separator(separator)
    field_pattern = (
        f'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^{sep_pattern}]*+{sep_pattern}'
    )
    return as_column(line).rlike(
        rf"\A(?:{field_pattern})*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
    )


def header_positions(
    header: ColumnOrName, required_columns: ColumnOrName, separator: str
) -> Column:
    """Return each required column's first 0-based position in the header, or -1 if missing."""
    names = split_fields(header, separator)
    return F.transform(
        required_columns, lambda name: F.array_position(names, name).cast("int") - 1
    )


def missing_headers(
    header: ColumnOrName, required_columns: ColumnOrName, separator: str
) -> Column:
    """Return required columns missing from the header, sorted and comma-separated; null if none."""
    missing = F.sort_array(
        F.array_except(required_columns, split_fields(header, separator))
    )
    return F.when(F.size(missing) > 0, F.array_join(missing, ","))


def parse_typed_value(column_name: str, dtype: str) -> Column:
    """Cast a string column to `dtype`. Missing-value tokens and invalid values become null."""
    field = f"`{column_name}`"
    tokens = ", ".join(f"'{token}'" for token in MISSING_VALUE_TOKENS)
    predicate = (
        f"RLIKE r'{_INTEGER_PATTERN}'" if dtype == "int" else f"NOT IN ({tokens})"
    )
    return F.expr(
        f"CASE WHEN {field} {predicate} THEN try_cast({field} AS {dtype}) END"
    )
