"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Two independent 64-bit hashes keep the collision probability negligible at any input size.
_SEEDS = (1, 2)


def _wildcard_fingerprints(group_col: str) -> Column:
    """Fingerprint two patterns: a wildcard replacing the current character, and one before it.

    A fingerprint is the XOR of the (position, character) hashes. Running XORs compute all pattern
    fingerprints in time linear in the string length; building the patterns would be quadratic.
    """
    window = Window.partitionBy("node").orderBy("position")
    prefix_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    substitutions, insertions = [], []
    for seed in _SEEDS:
        char_hash = F.expr(f"xxhash64({seed}, {group_col}, position, character)")
        shifted_hash = F.expr(f"xxhash64({seed}, {group_col}, position + 1, character)")
        prefix_correction = F.coalesce(
            F.bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(prefix_window), F.lit(0)
        )
        substitutions.append(
            F.bit_xor(char_hash).over(full_window).bitwiseXOR(char_hash)
        )
        insertions.append(
            F.bit_xor(shifted_hash).over(full_window).bitwiseXOR(prefix_correction)
        )
    return F.array(F.array(*substitutions), F.array(*insertions))


def find_one_edit_edges(df: DataFrame, node: str, text: str, within: str) -> DataFrame:
    """Return edges between nodes in the same `within` group with `text` at Levenshtein distance 1.

    Such strings share a single-wildcard pattern, like 'l?dz', and all strings matching a pattern
    are one edit apart. Each node is linked only to the pattern's minimum node, which gives the same
    connected components as linking all pairs. A pattern matches at most one string per character
    of the alphabet, plus one with the character omitted.
    """
    # Append a sentinel so that an insertion at the end of the string has a position.
    characters = df.select(
        F.col(node).alias("node"),
        F.unhex(F.md5(within)).alias("area"),
        F.posexplode(F.split(F.concat(text, F.lit("$")), "")).alias(
            "position", "character"
        ),
    )
    patterns = characters.select(
        "node", "area", "position", _wildcard_fingerprints("area").alias("patterns")
    )
    patterns = patterns.select(
        "node", "area", "position", F.explode("patterns").alias("pattern")
    )
    min_node = F.min("node").over(Window.partitionBy("area", "position", "pattern"))
    return patterns.select("node", min_node.alias("other")).filter("node != other")
