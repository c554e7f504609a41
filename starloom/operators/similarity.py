"""Fuzzy matching of ids whose texts are within edit distance 1, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from starloom.operators.joins import skew_safe_join, union_by_name
from starloom.sources.scratch import materialize

CHUNK_LENGTH = 64
IDS_PER_TILE = 256


def find_similar_pairs(df: DataFrame, ids_per_tile: int = IDS_PER_TILE) -> DataFrame:
    """Match ``(id, scope, text)`` rows within each scope, returning ``(id_a, id_b, edits)``.

    ``id_a`` < ``id_b``, and ``edits`` is the minimum edit distance, 0 or 1, between any texts of the
    two ids. Distinct spellings are matched first and then expanded to ids, so the cost scales only
    with the input and output sizes.
    """
    df = df.distinct()
    spellings = materialize(
        df.groupBy("scope", "text")
        .agg(count("*").alias("holders"))
        .withColumn("spelling", monotonically_increasing_id())
    )
    exact_matches = spellings.filter("holders > 1").selectExpr(
        "spelling AS spelling_a",
        "spelling AS spelling_b",
        "holders",
        "holders AS holders_b",
        "0 AS edits",
    )
    matches = union_by_name([exact_matches, _find_single_edit_pairs(spellings)])

    # Hash the ids of a common spelling into tiles to avoid skew. Tile pairs are distributed before
    # any ids are joined, so a task generates at most one tile's pairs for each tile it processes.
    def num_tiles(count_column: str) -> Column:
        return ceil(col(count_column) / ids_per_tile)

    tiled_ids = materialize(
        skew_safe_join(df, spellings, ["scope", "text"]).select(
            "spelling", "id", pmod(xxhash64("id"), num_tiles("holders")).alias("tile")
        )
    )
    pairs = (
        matches.withColumn("tile", explode(sequence(lit(0), num_tiles("holders") - 1)))
        .withColumn("tile_b", explode(sequence(lit(0), num_tiles("holders_b") - 1)))
        .join(tiled_ids.toDF("spelling_b", "other", "tile_b"), ["spelling_b", "tile_b"])
        .join(
            tiled_ids.withColumnRenamed("spelling", "spelling_a"),
            ["spelling_a", "tile"],
        )
        .filter("id < other OR (edits = 1 AND id > other)")
    )
    return pairs.groupBy(
        least("id", "other").alias("id_a"), greatest("id", "other").alias("id_b")
    ).agg(F.min("edits").alias("edits"))


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    # Prevent a broadcast join: Spark's size estimate ignores that each text has many signatures.
    signatures = _deletion_signatures(spellings).hint("merge")
    candidates = (
        signatures.alias("a")
        .join(signatures.alias("b"), "signature")
        .filter("a.spelling < b.spelling AND (a.cut = b.cut OR a.cut = 0 OR b.cut = 0)")
        .selectExpr("a.spelling AS spelling_a", "b.spelling AS spelling_b")
    )
    # Signature hashes can collide, so verify the candidates against the actual texts.
    left = spellings.withColumnRenamed("spelling", "spelling_a")
    right = spellings.toDF(*(f"{name}_b" for name in spellings.columns))
    return (
        candidates.distinct()
        .join(left, "spelling_a")
        .join(right, "spelling_b")
        .filter("scope = scope_b AND levenshtein(text, text_b, 1) = 1")
        .selectExpr("spelling_a", "spelling_b", "holders", "holders_b", "1 AS edits")
    )


def _deletion_signatures(spellings: DataFrame) -> DataFrame:
    """Hash each text with the character at ``cut`` deleted, and with no deletion (``cut`` = 0).

    Two texts differ by one substitution if they match after deleting the same position, and by one
    insertion if a deletion from the longer gives the shorter. The text around a chunk is hashed once
    for all deletions in that chunk, which keeps very long texts cheap. Chunk boundaries are based on
    ``full``, the length of the longer text.
    """
    chunks = spellings.selectExpr(
        "*", "explode(array(length(text), length(text) + 1)) AS full"
    ).selectExpr("*", f"explode(sequence(0, full - 1, {CHUNK_LENGTH})) AS before")
    chunks = chunks.selectExpr(
        "*", f"greatest(full - before - {CHUNK_LENGTH}, 0) AS after"
    )
    chunks = chunks.selectExpr(
        "spelling",
        "full = length(text) AS is_longer",
        "xxhash64(scope, full, left(text, before), right(text, after)) AS around",
        "substring(text, before + 1, length(text) - before - after) AS chunk",
    )
    deletions = chunks.selectExpr(
        "*", "explode(if(is_longer, sequence(1, length(chunk)), array(0))) AS cut"
    )
    return deletions.selectExpr(
        "spelling",
        "cut",
        "xxhash64(around, concat(left(chunk, cut - 1), substring(chunk, cut + 1))) AS signature",
    )
