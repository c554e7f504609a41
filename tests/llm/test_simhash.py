import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starloom.llm import queries, simhash
from tests.llm.texts import collect_column_by_id, create_documents_df, generate_prose
from tests.support import create_df, rows, read_records


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        "u8",
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(fingerprints: dict) -> dict:
    components = {node: {node} for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= 4 and components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def test_masks_cover_every_four_bit_difference():
    differences = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], 4)), "u8"
    )
    masks = np.array(simhash.covering_masks(4), "i8").view("u8")
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 32


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a B c",
        "a b c d",
        "a\tb  c\nd e",
        "É é \x1c x y z",
        "a " * 9,
    ]
    texts.append(generate_prose(1, simhash.SHINGLE_BATCH_SIZE + 4))
    actual = collect_column_by_id(
        simhash.with_fingerprint(create_documents_df(spark, texts)), "fingerprint"
    )
    assert [fp % 2**64 for fp in actual] == [reference_simhash(text) for text in texts]


@pytest.mark.parametrize("tile_side", [8, simhash.TILE_SIZE])
def test_clustering_matches_reference_on_chains_and_dense_clusters(spark, tile_side):
    rng = random.Random(4)

    def flip_random_bits(fingerprint, distance):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(63), distance))

    fingerprints = [-1]
    for _ in range(80):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([4, 4, 4, 5]))
        )
    fingerprints += [flip_random_bits(0, rng.randint(2, 4)) for _ in range(200)]
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints * 2]
    )
    component_ids = dict(
        rows(simhash.cluster_fingerprints(fingerprints_df, 4, tile_side))
    )
    assert {
        fp: component_ids.get(fp, fp) for fp in fingerprints
    } == reference_connected_components(dict(zip(fingerprints, fingerprints)))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_prose(1, 4000)
    other_text = generate_prose(2)
    data = [
        (7, long_text, "b"),
        (7, long_text, "a"),
        (7, long_text, "a"),
        (8, f"{long_text} more", "c"),
    ]
    data += [
        (None, long_text, "d"),
        (None, other_text, "e"),
        (3, None, "f"),
        (2, " ", None),
    ]
    docs = create_df(spark, "doc_id bigint, text string, source string", data)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert rows(deduplicated_df) == [
        (None, other_text, "e"),
        (2, " ", None),
        (7, long_text, "a"),
    ]


def test_query_matches_reference_implementation(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_records(input_dir, "documents")
    }
    component_ids = reference_connected_components(fingerprints)
    expected = [
        (doc_id, f"{fp:016x}", component_ids[doc_id])
        for doc_id, fp in fingerprints.items()
    ]
    assert rows(queries.simhash_groups(spark, input_dir)) == rows(expected)
