"""Column expressions for splitting, counting and comparing physical lines of text.

A line ends at LF, CRLF or a lone CR. Non-empty text after the last line ending counts as a line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions import ColumnOrName, as_column

BYTE_ORDER_MARK = "\ufeff"

_LINE_PATTERN = r"(?!\z)([^\r\n]*+)\r?+\n?+"
_NON_EMPTY_LINE_PATTERN = r"([^\r\n]++)[\r\n]*+"


def normalize_line_endings(text: ColumnOrName) -> Column:
    """Normalize the text so that every line, including the last, ends in a single LF."""
    text, lf = as_column(text), F.lit("\n")
    is_terminated = (text == "") | text.endswith("\n") | text.endswith("\r")
    terminated = F.when(is_terminated, text).otherwise(F.concat(text, lf))
    return F.replace(F.replace(terminated, F.lit("\r\n"), lf), F.lit("\r"), lf)


def line_count(text: ColumnOrName) -> Column:
    """Count lines, including empty ones, without splitting the text."""
    normalized = normalize_line_endings(text)
    return (
        F.octet_length(normalized) - F.octet_length(F.replace(normalized, F.lit("\n")))
    ).cast("bigint")


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Drop one leading byte-order mark."""
    text = as_column(text)
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def first_line(text: ColumnOrName) -> Column:
    """Return the first non-empty line, ignoring a byte-order mark; '' if there is none."""
    return F.regexp_extract(text, r"\A\ufeff?[\r\n]*+([^\r\n]*+)", 1)


def first_line_no(text: ColumnOrName) -> Column:
    """Return the 1-based number of the line that `first_line` returns."""
    return line_count(F.regexp_extract(text, r"\A\ufeff?([\r\n]*+)", 1)) + 1


def filled_line_count(text: ColumnOrName) -> Column:
    """Count non-empty lines, ignoring a byte-order mark."""
    return F.regexp_count(strip_byte_order_mark(text), F.lit(r"[^\r\n]++")).cast(
        "bigint"
    )


def split_lines(text: ColumnOrName, *, keep_empty: bool) -> Column:
    """Split the text into an array of lines, without line endings."""
    return F.regexp_extract_all(
        text, F.lit(_LINE_PATTERN if keep_empty else _NON_EMPTY_LINE_PATTERN)
    )


def split_line_blocks(
    text: ColumnOrName, block_size: int, *, keep_empty: bool
) -> Column:
    """Split the text into blocks of up to `block_size` lines, as counted by `split_lines`."""
    line_pattern = _LINE_PATTERN if keep_empty else _NON_EMPTY_LINE_PATTERN
    return F.regexp_extract_all(
        text, F.lit(f"(?:{line_pattern}){{1,{block_size}}}+"), 0
    )


def first_difference(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the number of the first differing line present in both texts, or null if none."""
    old = normalize_line_endings(old)
    new = normalize_line_endings(new)
    line_matches = F.zip_with(
        F.split(old, "\n"), F.split(new, "\n"), lambda a, b: a == b
    )
    either_is_prefix = new.startswith(old) | old.startswith(new)
    return F.when(~either_is_prefix, F.array_position(line_matches, False))
