"""Detect multiline records in files that are split across tasks.

Whether a line starts inside a quoted field depends on all preceding lines. However, each line's
end state can be computed independently for both start states, and these transitions compose. They
are composed within chunks of lines, then across one summary per chunk, so no task needs a whole
file. Lines without a quote don't change the state and are skipped.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starload.functions.delimited import ends_inside_quotes
from starload.operators.sequences import consecutive_pairs
from starload.storage.scratch import materialize

_LINES_PER_STRETCH = 1 << 20
_LINE_KEY = ["table_no", "line_no"]
_CHUNK_KEY = ["table_no", "stretch"]


def _compose_quote_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote-state transitions cumulatively over `window`.

    In the result, from_outside and from_inside indicate whether the transitions up to each row end
    inside quotes. A transition either resets the state to a constant, toggles it, or preserves it.
    """
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    swapped = F.col("swapped")
    last_reset = F.last(
        F.when(outside == inside, outside != swapped), ignorenulls=True
    ).over(window)
    return (
        transitions.withColumn(
            "swapped", F.count_if(outside & ~inside).over(window) % 2 == 1
        )
        .withColumn("settled", last_reset)
        .withColumn("from_outside", F.expr("coalesce(settled, false) != swapped"))
        .withColumn("from_inside", F.expr("coalesce(settled, true) != swapped"))
    )


def _find_multiline_boundaries(lines: DataFrame, separator: str) -> DataFrame:
    """Return the lines that start a multiline record (is_open) and the lines that end one."""
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("line_no")
    table_window = Window.partitionBy("table_no").orderBy("stretch")
    transitions = lines.filter(F.col("line").contains('"')).select(
        *_LINE_KEY,
        F.expr(f"line_no DIV {_LINES_PER_STRETCH} AS stretch"),
        ends_inside_quotes("line", separator).alias("from_outside"),
        ends_inside_quotes(F.concat(F.lit('"'), "line"), separator).alias(
            "from_inside"
        ),
    )
    transitions = _compose_quote_transitions(transitions, chunk_window)
    chunk_transitions = transitions.groupBy(*_CHUNK_KEY).agg(
        *(
            F.max_by(name, "line_no").alias(name)
            for name in ("from_outside", "from_inside")
        )
    )
    start_states = _compose_quote_transitions(chunk_transitions, table_window).select(
        *_CHUNK_KEY,
        F.lag("from_outside", default=False).over(table_window).alias("starts_inside"),
    )
    return (
        transitions.join(start_states, _CHUNK_KEY)
        .withColumn("is_open", F.expr("if(starts_inside, from_inside, from_outside)"))
        .withColumn(
            "was_open", F.coalesce(F.lag("is_open").over(chunk_window), "starts_inside")
        )
        .filter("is_open != was_open")
        .select(*_LINE_KEY, "stretch", F.struct(*_LINE_KEY, "is_open").alias("turn"))
    )


def join_quoted_lines(lines: DataFrame, separator: str) -> tuple[DataFrame, DataFrame]:
    """Assemble (table_no, line_no, line, end) rows into single-line and multiline records.

    Both DataFrames have table_no, line_no and line, with embedded line endings preserved. Empty
    lines outside quotes are dropped. After an unclosed quote, each line is a separate record.
    """
    boundaries = materialize(_find_multiline_boundaries(lines, separator))
    multiline_keys = materialize(
        consecutive_pairs(boundaries, "table_no", ["stretch"], ["line_no"], "turn")
        .filter("earlier.is_open")
        .selectExpr(
            "earlier.table_no",
            "earlier.line_no AS first_line_no",
            "explode(sequence(earlier.line_no, later.line_no)) AS line_no",
            "later.line_no AS last_line_no",
        )
    )
    single_line_df = (
        lines.filter("line != ''")
        .join(multiline_keys, _LINE_KEY, "left_anti")
        .select(*_LINE_KEY, "line")
    )
    line_struct = (
        "struct(line_no, if(line_no < last_line_no, line || end, line) AS text)"
    )
    multiline_df = (
        lines.join(multiline_keys, _LINE_KEY)
        .groupBy("table_no", "first_line_no")
        .agg(F.expr(f"array_join(sort_array(collect_list({line_struct})).text, '')"))
    )
    return single_line_df, multiline_df.toDF(*single_line_df.columns)
