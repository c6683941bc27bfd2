"""Predefined queries over a directory's `documents`, `labels` and `benchmark` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontamination import find_contamination
from starload.llm.evidence import train_classifier
from starload.llm.jaccard import near_duplicate_groups
from starload.llm.language import identify_languages, train_tagger
from starload.llm.language_model import score_texts, train_language_model
from starload.llm.packing import split_into_pieces, place_pieces
from starload.llm.patterns import PackingPlan
from starload.llm.quality import score_quality
from starload.llm.quality_rules import apply_quality_rules
from starload.llm.repeats import remove_repeated_spans
from starload.llm.token_counts import count_tokens
from starload.llm.vocabulary import load_vocabulary
from starload.storage.scratch import new_location

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOKEN_CACHE_SETTING = "spark.starload.tokenCache.dir"

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def _is_held_out(n_folds: int) -> Column:
    """Flag one of `n_folds` folds as held out, by CRC32 of doc_id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, given its text and its site's other documents.

    Documents have no URL, so `source` and `lang` are used as the host and path levels.
    """
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_quality(
        docs, train_classifier(docs, labels), levels=["source", "lang"]
    )
    return scored.selectExpr(
        "doc_id", "score", "score >= 0.5 AS kept", "text_score", "site_prior"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    matches = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from tagger training."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(3)
    return identify_languages(docs, train_tagger(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.greatest(F.size("spans") - 1, F.lit(0)).cast("long").alias("n_switches"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 80% Jaccard similarity on 5-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    Counts are cached in `spark.starload.tokenCache.dir`, or in a new directory if that is unset.
    """
    cache_dir = spark.conf.get(TOKEN_CACHE_SETTING, None) or new_location(
        spark, "token-counts"
    )
    vocabulary = load_vocabulary(COUNTING_TOKENIZER)
    counts = count_tokens(read_documents(spark, data_dir), vocabulary, cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document metrics and rule results. base_failed flags short or repetitive text."""
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    rule_results = apply_quality_rules(read_documents(spark, data_dir))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return rule_results.select(
        *columns,
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence in the corpus."""
    return remove_repeated_spans(read_documents(spark, data_dir)).drop("original")


def checksummed_pieces(docs: DataFrame) -> tuple[DataFrame, PackingPlan]:
    """Split documents into training pieces, each with an ids_crc32 checksum readers can verify."""
    vocabulary = load_vocabulary(PACKING_TOKENIZER, by_word=True)
    pieces, plan = split_into_pieces(
        docs, vocabulary, end_id=END_ID, capacity=SEQUENCE_TOKENS
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "ids",
    ]
    return pieces.selectExpr(*columns), plan


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    pieces, plan = checksummed_pieces(read_documents(spark, data_dir))
    return place_pieces(pieces.drop("ids"), plan)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out a fifth of the corpus from model training."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(5)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
