"""Parse JSON objects into lookup tables of (lookup_key, lookup_value) rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEMONYM_FILE = "demonyms.json"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def lookup_entries(files: DataFrame) -> DataFrame:
    """Explode (file_name, body) rows into (file_name, lookup_key, lookup_value) rows.

    Duplicate keys keep their last value. A body that isn't exactly one complete JSON object
    yields no rows.
    """
    # from_json ignores anything after the first value. To check that the whole body was consumed,
    # wrap it in an array, followed by a sentinel that the body cannot contain.
    sentinel = F.sha2("body", 256)
    wrapped = F.concat(F.lit("["), "body", F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    objects = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)
    is_valid = (F.size(objects) == 2) & (F.get(objects, 1)["end"] == sentinel)
    entries = F.posexplode(F.when(is_valid, F.get(objects, 0)))
    return (
        files.select("file_name", entries.alias("position", "lookup_key", "value"))
        .groupBy("file_name", "lookup_key")
        .agg(F.expr("max_by(value, position) AS lookup_value"))
    )


def dictionary(files: DataFrame, file_name: str = DEMONYM_FILE) -> DataFrame:
    """Return one file's lookup entries, or no rows if it is missing or malformed."""
    return lookup_entries(files.filter(F.col("file_name") == file_name)).drop(
        "file_name"
    )


def empty_dictionary(spark: SparkSession) -> DataFrame:
    return spark.sql("SELECT '' AS lookup_key, '' AS lookup_value WHERE false")


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup entries from the JSON file at `path`."""
    file_df = spark.read.text(path, wholetext=True).selectExpr(
        "'' AS file_name", "value AS body"
    )
    return lookup_entries(file_df).drop("file_name")
