"""Word-level language identification for texts that may mix languages."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.arrays import list_array, parent_indices, run_bounds
from starload.llm.tagger import Tagger, fit_tagger, split_letter_words
from starload.llm.words import slice_texts

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, n_words: long, "
    "spans: array<struct<start: long, end: long, lang: string>>>"
)
# Up to 600 characters, plus up to 40 more to complete the last word.
_PASSAGE_PATTERN = r"(?s).{1,600}\S{0,40}"
# Text is labelled in chunks of this many bytes, divided by the number of languages.
_LABELLING_BYTES = 8 << 20


def train_tagger(
    labelled: DataFrame, *, passages_per_language: int = 400, max_passages: int = 80_000
) -> Tagger:
    """Fit a tagger on the rows with a non-null `lang` and at least one letter in `text`.

    Every language is trained on up to `passages_per_language` passages of at most 640 characters.
    If the total exceeds `max_passages`, that limit is split evenly across languages, with at least
    one passage each. Passages are sampled by hash from anywhere in about `passages_per_language`
    texts, so the sample is independent of duplicates and row order.
    """
    examples = labelled.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = (
        examples.select("lang", F.xxhash64("text"))
        .distinct()
        .groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .collect()
    )
    languages = [row["lang"] for row in counts]
    n_texts = [row["count"] for row in counts]

    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    n_lang_texts = F.get(F.lit(n_texts).cast("array<long>"), F.col("label").cast("int"))
    hash_window = Window.partitionBy("label").orderBy(F.hash("passage"), "passage")
    sample = (
        examples.withColumn("label", label)
        .filter(F.pmod(F.xxhash64("text"), n_lang_texts) < passages_per_language)
        .withColumn(
            "passage",
            F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)),
        )
        .select("label", "passage")
        .distinct()
        .withColumn("rank", F.row_number().over(hash_window))
        .filter(F.col("rank") <= passages_per_language)
        .orderBy("rank", "label")
        .limit(max(max_passages, len(languages)))
        .toArrow()
        .sort_by([("label", "ascending"), ("rank", "ascending")])
    )
    priors = np.array(n_texts) / max(sum(n_texts), 1)
    return fit_tagger(sample["passage"], sample["label"].to_numpy(), languages, priors)


def _label_texts(tagger: Tagger, texts: pa.Array) -> pa.Array:
    words = split_letter_words(texts)
    lang_codes = pa.array([*tagger.languages, UNDETERMINED])
    rows = parent_indices(words.counts)
    n_words = words.counts
    probabilities = (
        tagger.probabilities(words) if tagger.languages else np.zeros((len(rows), 1))
    )
    totals = np.array(
        [np.bincount(rows, column, len(texts)) for column in probabilities.T]
    )
    predicted = np.where(n_words > 0, totals.argmax(axis=0), len(tagger.languages))
    scores = (totals.max(axis=0) / np.maximum(n_words, 1)).clip(0, 1).round(4)

    labels = probabilities.argmax(axis=1)
    span_bounds = run_bounds(rows * len(lang_codes) + labels)
    first_words = span_bounds[:-1]
    last_words = span_bounds[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words],
            words.ends[last_words],
            lang_codes.take(labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    spans = list_array(spans, np.searchsorted(first_words, words.bounds))
    return pa.StructArray.from_arrays(
        [lang_codes.take(predicted), scores, n_words, spans],
        ["lang_pred", "score", "n_words", "spans"],
    )


def predict_language(text: Column | str, tagger: Tagger) -> Column:
    """Label every word of a text, and return the struct (lang_pred, score, n_words, spans).

    lang_pred is the language with the highest expected fraction of words, and score is that
    fraction rounded to four decimals. Ties go to the more frequent language. `spans` holds the byte
    offsets of runs of words with the same predicted language. Long texts are labelled in full, in
    sequences of 256 words.

    The result is `und` with score 0 if the text is null or has no letters, or if the tagger had
    no training data.
    """
    max_bytes = _LABELLING_BYTES // max(len(tagger.languages), 4)

    def label_batch(texts: pa.Array) -> pa.Array:
        chunks = (texts[rows] for rows in slice_texts(texts, max_bytes))
        return pa.concat_arrays(map(partial(_label_texts, tagger), chunks))

    # Mark the UDF nondeterministic so Spark doesn't run it for both a filter and the projection.
    return F.arrow_udf(label_batch, _PREDICTION_SCHEMA).asNondeterministic()(
        F.make_valid_utf8(text)
    )


def identify_languages(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return doc_id and the fields of `predict_language` for each row, without a shuffle.

    Each row is classified independently by its text, including duplicates and rows with a null id.
    """
    predictions = docs.select(
        "doc_id", predict_language("text", tagger).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")
