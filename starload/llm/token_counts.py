"""Cached token counting, which avoids re-encoding the same content with the same tokenizer.

The cache is an append-only Parquet table of (content_digest, n_tokens), partitioned by `tokenizer`:
a digest of the vocabulary and its library version. Concurrent jobs with the same cache misses
append duplicate counts, which is harmless.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.staging import keeps_only_result
from starload.llm.vocabulary import ID_TYPE, Encoder, Vocabulary, get_task_encoder
from starload.llm.words import in_chunks
from starload.operators.skew import skew_join
from starload.storage.folder import Folder
from starload.storage.scratch import materialize

_CACHE_SCHEMA = "content_digest binary, n_tokens long"


def plain_content(text: Column) -> Column:
    """Replace null with "" and invalid UTF-8 with U+FFFD. Neither affects tokenization."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _count_batch_tokens(
    encode: Encoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in in_chunks(batches):
        n_bytes = pc.binary_length(encode(chunk["text"])).cast(pa.int64())
        counts = pc.divide(n_bytes, ID_TYPE.itemsize)
        yield pa.record_batch(
            {"content_digest": chunk["content_digest"], "n_tokens": counts}
        )


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    if not Folder(spark, cache_path).names():
        return spark.sql("SELECT X'' AS content_digest, 0L AS n_tokens LIMIT 0")
    return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)


@keeps_only_result
def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    *,
    normalise: Callable[[Column], Column] = plain_content,
) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each row's normalised text, and update the cache.

    Texts are encoded in full, without special tokens. Cache misses are found using digests only,
    and one row per miss is fetched by id, so duplicate and cached texts don't skew any task. When
    there are few misses, no text is shuffled.

    Null text is treated as empty. Duplicate rows and rows with a null id each get a count, and
    empty input gives empty output. `cache_dir` must be on storage shared by all executors.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={vocabulary.digest}"
    text = plain_content(normalise(F.col("text")))
    contents = docs.select(
        "doc_id", F.xxhash64("doc_id").alias("holder"), text.alias("text")
    )
    contents = contents.withColumn("content_digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.octet_length("text").cast("long")
    digests = materialize(contents.withColumn("n_bytes", n_bytes).drop("text"))

    misses = materialize(
        digests.groupBy("content_digest")
        .agg(F.min("holder").alias("holder"))
        .join(_read_cached_counts(spark, cache_path), "content_digest", "left_anti")
    )
    if not misses.isEmpty():
        join_keys = ["holder", "content_digest"]
        uncached = (
            contents.drop("doc_id")
            .join(misses, join_keys, "left_semi")
            .dropDuplicates(join_keys)
        )
        new_counts = uncached.mapInArrow(
            partial(_count_batch_tokens, get_task_encoder(spark, vocabulary)),
            _CACHE_SCHEMA,
        )
        new_counts.write.mode("append").parquet(cache_path)

    counts = _read_cached_counts(spark, cache_path).dropDuplicates(["content_digest"])
    joined = skew_join(digests, counts, ["content_digest"], "left", salt_by=["holder"])
    return joined.select("doc_id", "n_bytes", "n_tokens")
