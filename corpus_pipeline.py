"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where sf_dir is the input table directory, and processes the
full output of the previous stage. All stages except the last preserve their input columns,
regardless of name. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.decontamination import find_contamination
from starload.llm.jaccard import near_duplicate_groups
from starload.llm.language import predict_language, train_tagger
from starload.llm.packing import place_pieces
from starload.llm.queries import checksummed_pieces, read_benchmark, read_documents
from starload.llm.repeats import remove_repeated_spans
from starload.llm.staging import keeps_only_result
from starload.storage.scratch import materialize

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which one language accounts for at least half of the words.

    The tagger is trained on rows with a `lang` label and classifies every row by its text alone.
    Null texts and texts without letters are dropped. If no row is labeled, all others are kept.
    """
    tagger = train_tagger(docs)
    min_share = MIN_LANGUAGE_SHARE if tagger.languages else 0
    predictions = docs.select(
        F.struct("*").alias("row"), predict_language("text", tagger).alias("verdict")
    )
    return predictions.filter(
        f"verdict.n_words > 0 AND verdict.score >= {min_share}"
    ).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group.

    If several rows share that id, including exact duplicates, the first in text order is kept.
    Texts without words and rows with a null id never match another document and are kept.
    """
    canonical_ids = (
        near_duplicate_groups(docs).filter("doc_id = component_id").select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    deduplicated = rows.withColumn("rank", rank).filter("rank = 1").select("row.*")
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 50 or more words and update `n_chars`.

    Documents left with no words are dropped. Rows with nothing to remove pass through unchanged.
    """
    has_removals = F.col("n_removed_words") > 0
    updated_row = F.col("original").withField("text", F.col("text"))
    if dtype := dict(docs.dtypes).get("n_chars"):
        updated_row = updated_row.withField("n_chars", F.length("text").cast(dtype))
    rows = remove_repeated_spans(docs).filter(
        ~has_removals | F.col("text").rlike(r"\S")
    )
    row = F.when(has_removals, updated_row).otherwise(F.col("original"))
    return rows.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or an entire shorter item."""
    contaminated = find_contamination(docs, read_benchmark(spark, sf_dir)).filter(
        "n_hit > 0"
    )
    rows = docs.select(F.struct("*").alias("row"))
    join_condition = F.expr("row.doc_id <=> doc_id AND xxhash64(row.text) = text_hash")
    # Materialize the keys so Spark knows their size and avoids shuffling texts for a small key set.
    keys = materialize(contaminated.select("doc_id", "text_hash").distinct())
    return rows.join(keys, join_condition, "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document pieces, each with its token ids and its position in a sequence.

    `starload.llm.packing.assemble_sequences` turns them into one padded row per sequence.
    """
    return place_pieces(*checksummed_pieces(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


@keeps_only_result
def _run_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result to the shared directory as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = _run_stage(docs, stage, sf_dir)
    return docs
