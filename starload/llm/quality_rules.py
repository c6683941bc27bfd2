"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-ins.

Nothing is shuffled and no Python runs on executors. Words are runs of anything but ASCII white
space, and lines end at line feeds. The default thresholds follow Rae et al., "Scaling Language
Models: Methods, Analysis & Insights from Training Gopher", 2021, appendix A.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Threshold(NamedTuple):
    """A text passes if the measure lies from `least` to `most`; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("n_words", 50, 100_000),
    Threshold("mean_word_length", 3, 10),
    Threshold("symbol_ratio", most=0.1),
    Threshold("letter_word_ratio", least=0.8),
    Threshold("capital_ratio", most=0.5),
    Threshold("stop_word_ratio", least=0.03),
    Threshold("repeat_word_ratio", most=0.5),
    Threshold("dup_line_ratio", most=0.3),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was with as be have",
    "der die das und in den von zu mit sich des auf für ist nicht ein eine",
    "de la le et les des en un du une que est pour dans qui",
    "de la que el en y los las se del un por con no una",
)

# Each ratio, as the count above the line and the count below it.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _sorted_windows(words: Column) -> Column:
    """Return (window, at) for every three consecutive words, sorted so that equal ones meet."""
    windows = F.regexp_extract_all(
        F.array_join(words, " "), F.lit(r"\G(?=(\S++ \S++ \S++))\S++ ")
    )
    placed = F.transform(
        windows, lambda text, at: F.struct(text.alias("window"), at.alias("at"))
    )
    return F.sort_array(placed)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words in sorted windows that equal a neighbour."""
    following = F.slice(windows, 2, F.size(windows))
    pairs = F.array_compact(
        F.zip_with(
            windows,
            following,
            lambda a, b: F.when(a.window == b.window, F.array(a.at, b.at)),
        )
    )
    covered = F.transform(F.flatten(pairs), lambda at: F.array(at, at + 1, at + 2))
    return F.size(F.array_distinct(F.flatten(covered)))


def _count_expressions(stop_words: Iterable[str]) -> dict[str, Column]:
    """Return the counts as expressions over the columns text, words, lines and windows."""
    listed = {word for line in stop_words for word in line.split()}
    forms = sorted(listed | {word.capitalize() for word in listed})

    def matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    def lines_like(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern)))

    return {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_letter_words": matches(r"\p{L}\S*+"),
        "n_capitals": matches(r"\p{Lu}"),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(forms))),
        "n_lines": F.size("lines"),
        "n_bullet_lines": lines_like(r"\A\s*+[-*•‣◦]"),
        "n_ellipsis_lines": lines_like(r"(?:\.\.\.|…)\s*+\z"),
    }


def _failed_rules(
    thresholds: Sequence[Threshold], measures: dict[str, Column]
) -> Column:
    """Compile the table into the list of measures that are out of their bounds."""
    checks = []
    for name, least, most in thresholds:
        if name not in measures:
            raise ValueError(f"{name} is none of the measures {', '.join(measures)}")
        is_out = (measures[name] < F.lit(least)) | (measures[name] > F.lit(most))
        checks.append(F.when(is_out, name))
    return F.array_compact(F.array(*checks).cast("array<string>"))


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return doc_id, all counts and ratios, broken_rules and kept (none broken) for each row.

    n_lines counts the lines with a word, and n_dup_lines those of them that equal an earlier one.
    n_repeat_words counts the words in any three consecutive ones that the text has twice or more.
    A value on a threshold passes. A null text is an empty one, whose counts and ratios are all 0.
    Each row is judged by its text alone, also a repeated one or one without id.
    """
    parts = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(r"\S++"), 0))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn("windows", _sorted_windows(F.col("words")))
    )
    counts = _count_expressions(stop_words)
    # Filters don't pass a generator, so one on `kept` can't make each rule split the text anew.
    row = F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    counted = parts.select("doc_id", F.inline(F.array(row)))

    measures = {name: F.col(name) for name in counts}
    for name, (above, below) in _RATIOS.items():
        measures[name] = F.col(above) / F.greatest(below, F.lit(1))
    broken = _failed_rules(thresholds, measures)
    return counted.select(
        "doc_id",
        *(measure.alias(name) for name, measure in measures.items()),
        broken.alias("broken_rules"),
        (F.size(broken) == 0).alias("kept"),
    )
