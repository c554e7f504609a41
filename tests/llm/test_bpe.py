import hashlib
import random
import unicodedata

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from starloom.llm import bpe, queries
from starloom.llm.corpus import VOCABULARY_FILE
from starloom.llm.merge_tree import (
    NO_TOKEN,
    merge_piece,
    merge_batch,
    build_pair_rank_lookup,
)
from tests.llm.texts import collect_column_by_id, create_documents_df, generate_prose
from tests.support import read_records

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@settings(database=None, deadline=None, max_examples=400)
@given(
    strategies.lists(strategies.text("ab", min_size=2, max_size=5), unique=True),
    strategies.text("ab", min_size=1, max_size=70),
)
def test_merge_tree_matches_brute_force(tokens, text):
    ranks = BYTE_RANKS | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    parts = [char.encode() for char in text]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        pos = min(pairs)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    row = np.full((1, 128), NO_TOKEN)
    row[0, 1 : len(text) + 1] = list(text.encode())
    merge_batch(row, build_pair_rank_lookup(ranks))
    expected = [ranks[part] for part in parts]
    assert (
        merge_piece(text.encode(), ranks) == row[row != NO_TOKEN].tolist() == expected
    )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids
):
    assigned_chars = [
        chr(cp) for cp in range(0x1F700) if unicodedata.category(chr(cp)) not in "CnCs"
    ]
    texts = [None, "", "  \n\n x  ", "it's I'LL <|endoftext|>", "a\x1c\x1d \x85 \x00 b"]
    texts += [
        " a".join(assigned_chars),
        "".join(random.Random(1).choices(assigned_chars, k=5000)),
    ]
    texts += ["ab" * 10_000, " " * 5000, generate_prose(1, 1000) * 500]
    encoded = bpe.encode(create_documents_df(spark, texts).coalesce(1), vocabulary)
    result = sorted(
        bpe.decode(encoded, vocabulary).collect(), key=lambda row: row.doc_id
    )
    for text, row in zip(texts, result, strict=True):
        assert row.ids == expected_ids(text or "") and row.n_tokens == len(row.ids)
        assert row.decoded == (text or "").encode()


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_no_ids(spark):
    sequences = [[104, 105], None, [], [104, 256], [-1], [None], [0xC3]]
    df = spark.createDataFrame(enumerate(sequences), "doc_id long, ids array<int>")
    decoded = collect_column_by_id(
        bpe.decode(df.coalesce(1), bpe.Vocabulary(BYTE_RANKS)), "decoded"
    )
    assert decoded == [b"hi", b"", b"", None, None, None, b"\xc3"]


def test_encode_handles_whole_piece_tokens_and_all_empty_batches(spark):
    vocabulary = bpe.Vocabulary(BYTE_RANKS | {b"abc": 300})
    for texts, ids in ((["abc", "abca"], [[300], [97, 98, 99, 97]]), ([""], [[]])):
        assert (
            collect_column_by_id(
                bpe.encode(create_documents_df(spark, texts), vocabulary), "ids"
            )
            == ids
        )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})


def test_token_digests_query_matches_tiktoken(spark, data_dir, expected_ids):
    snapshot_dir = str(data_dir / "sf0.01")
    expected = []
    for doc in read_records(snapshot_dir, "documents"):
        ids = expected_ids(doc["text"])
        digests = (
            hashlib.sha256(text.encode())
            for text in (",".join(map(str, ids)), doc["text"])
        )
        expected.append(
            (doc["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert sorted(
        map(tuple, queries.token_digests(spark, snapshot_dir).collect())
    ) == sorted(expected)
