"""SimHash near-duplicate detection, using covering LSH to avoid false negatives.

Covering LSH is from Pagh, "Locality-sensitive Hashing without False Negatives" (2016). For a
radius r, each bit position is assigned a non-zero (r + 1)-bit vector. Each such vector v defines a
mask: the positions whose vector has an odd dot product with v. Any r vectors are all orthogonal to
some v, so its mask clears every bit in which two fingerprints within distance r differ.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from starloom.llm.batches import with_batch_columns
from starloom.llm.columns import document_key, unique_column_name, text_or_empty
from starloom.llm.joins import bloom_join, assign_tiles
from starloom.operators.components import connected_components
from starloom.operators.joins import skew_safe_join
from starloom.sources.scratch import ScratchDir, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TILE_SIZE = 2048
SHINGLE_BATCH_SIZE = 2**16


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in more than half of the shingle hashes.

    Shingles are word n-grams with ASCII letters lowercased; duplicates count. Text with too few
    words forms a single shingle. Null text or text with no words has a fingerprint of zero.
    """

    def create_batch_fn() -> Callable[[pa.Array], list[tuple]]:
        return lambda texts: [
            (_compute_simhash(text, shingle_words),) for text in texts.to_pylist()
        ]

    return with_batch_columns(
        docs, text_or_empty().cast("binary"), "fingerprint long", create_batch_fn
    )


def covering_masks(radius: int) -> list[int]:
    """Return 2^(radius + 1) - 1 signed masks. Any ``radius`` bits are all clear in at least one."""
    vectors = range(1, 2 ** (radius + 1))
    position_vectors = [vectors[position % len(vectors)] for position in range(64)]
    return [
        _pack_bits([(u & v).bit_count() % 2 for u in position_vectors]) for v in vectors
    ]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Each group is a
    connected component, identified by its smallest non-null ``doc_id``, or null if there is none.
    Null and empty texts behave like any text with a fingerprint of zero. Duplicate rows are
    preserved, and rows that share only an id are separate documents. Other columns are ignored.
    """
    return _assign_groups(docs, shingle_words, max_distance, tile_side).select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Keep the first document in each group from ``near_duplicate_groups``, with all its columns.

    Returns exactly one row per group. Ties on id and text are broken by the remaining columns.
    """
    key_col = unique_column_name(docs, "key")
    row_col = unique_column_name(docs, "row")
    first_keys_df = materialize(
        _assign_groups(docs, shingle_words, max_distance, tile_side)
        .filter("key = first")
        .select(col("key").alias(key_col))
        .distinct()
    )
    # Union the keys to keep as marker rows, so the text is shuffled only once and partial
    # aggregation collapses heavily duplicated rows before the shuffle.
    packed_df = docs.select(document_key().alias(key_col), struct("*").alias(row_col))
    tie_break = when(isnotnull(row_col), col(row_col).dropFields("text").cast("string"))
    return (
        packed_df.unionByName(first_keys_df, allowMissingColumns=True)
        .groupBy(key_col)
        .agg(when(bool_or(isnull(row_col)), min_by(row_col, tie_break)).alias(row_col))
        .filter(isnotnull(row_col))
        .select(f"{row_col}.*")
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return the connected ``component`` of each ``fingerprint`` linked to a different one.

    Fingerprints are deduplicated first. Each bucket is split into tiles of bounded size, and each
    tile emits fewer edges than it has members, no matter how many pairs match.
    """
    masks = array(*(lit(mask).cast("long") for mask in covering_masks(max_distance)))
    with ScratchDir(fingerprints_df.sparkSession) as scratch:
        # Each fingerprint explodes into many rows, so size-based partitioning would overload tasks.
        num_partitions = int(scratch.spark.conf.get("spark.sql.shuffle.partitions"))
        distinct_df = (
            fingerprints_df.select("fingerprint").distinct().repartition(num_partitions)
        )
        bucketed_df = distinct_df.withColumn("mask", explode(masks)).selectExpr(
            "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
        )
        candidate_buckets_df = scratch.hold(
            bucketed_df.groupBy("bucket").count().filter("count > 1")
        )
        own_tile, all_tiles = assign_tiles(col("fingerprint"), col("count"), tile_side)
        groups_df = (
            bloom_join(bucketed_df, candidate_buckets_df, "bucket")
            .withColumn("other", explode(all_tiles))
            .groupBy("bucket", least(own_tile, "other"), greatest(own_tile, "other"))
            .agg(sort_array(collect_list("fingerprint")).alias("members"))
            .select("members")
        )

        def create_batch_fn() -> Callable[[pa.Array], list[tuple]]:
            return lambda batch: [
                (_find_component_roots(members.values.to_numpy(), max_distance),)
                for members in batch
            ]

        roots_df = with_batch_columns(
            groups_df, col("members"), "roots array<long>", create_batch_fn
        )
        edges_df = roots_df.select(inline(arrays_zip("members", "roots"))).toDF(
            "a", "b"
        )
        return connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_side: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's minimum key as ``first``."""
    fingerprints_df = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    fingerprints_df = materialize(
        fingerprints_df.select(document_key().alias("key"), "fingerprint")
    )
    components_df = cluster_fingerprints(fingerprints_df, max_distance, tile_side)
    members_df = skew_safe_join(
        fingerprints_df, components_df, "fingerprint", "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    first_keys_df = members_df.groupBy("component").agg(F.min("key").alias("first"))
    return skew_safe_join(members_df, first_keys_df, "component")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # Bytes methods lowercase only ASCII letters and split only on ASCII whitespace.
    words = text.lower().split()
    num_shingles = max(len(words) - shingle_words + 1, 1) if words else 0
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        batch = words[offset : offset + SHINGLE_BATCH_SIZE + shingle_words - 1]
        shingles = map(
            b" ".join, zip(*(batch[i:] for i in range(min(shingle_words, len(batch)))))
        )
        hashes = np.array(
            [xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return _pack_bits(2 * bit_counts > num_shingles)


def _pack_bits(bits: np.ndarray | list[int]) -> int:
    """Pack 64 bits, least significant first, into a signed integer."""
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little", signed=True)


def _find_component_roots(members: np.ndarray, radius: int) -> np.ndarray:
    """Map each fingerprint to the smallest in its component. Input must be sorted ascending."""
    bits = members.view(np.uint64)
    roots = members.copy()
    unvisited = np.arange(len(members))
    while len(unvisited) > 1:
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for node in component:
            is_neighbor = np.bitwise_count(bits[unvisited] ^ bits[node]) <= radius
            component.extend(unvisited[is_neighbor])
            unvisited = unvisited[~is_neighbor]
            if not len(unvisited):
                break
        roots[component] = members[component[0]]
    return roots
