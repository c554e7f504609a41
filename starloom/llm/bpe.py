"""Byte-level BPE encoding and decoding using a merge rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, size

from starloom.llm.batches import with_batch_columns
from starloom.llm.columns import text_or_empty
from starloom.llm.merge_tree import (
    NO_TOKEN,
    merge_piece,
    merge_batch,
    build_pair_rank_lookup,
)

# Pre-tokenization pattern used to train the rank files. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Pieces are grouped by merge tree width. A piece that is already a token needs no tree.
IS_TOKEN, WIDEST_ROW = 0, 128
# Number of merge trees per batch, sized to fit in the CPU cache.
MERGE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Vocabulary:
    """Maps token bytes to merge ranks, which are also the token ids. Lower ranks merge first."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Read one base64 token and rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text, adding ``ids`` (without special tokens) and the count ``n_tokens``.

    If ``round_trip`` is set, also decode the ids into a binary ``decoded`` column in the same pass.

    Rows are encoded independently, so duplicates and null ids need no special handling. Null or
    empty text yields no tokens. A single piece of n bytes takes O(n log n) time. Existing columns
    with the same names as the output columns are overwritten.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    pattern = vocabulary.pattern

    def make_batch_fn() -> Callable[[pa.Array], pa.StructArray]:
        encoder = _build_encoder(broadcast_ranks.value, pattern)
        decoder = _build_decoder(broadcast_ranks.value)

        def process_batch(texts: pa.Array) -> pa.StructArray:
            ids = encoder(texts)
            fields = (
                {"ids": ids, "decoded": decoder(ids)} if round_trip else {"ids": ids}
            )
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        return process_batch

    output_schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    encoded = with_batch_columns(
        docs, text_or_empty().cast("binary"), output_schema, make_batch_fn
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Partial sequences may not be valid UTF-8.

    A null or empty array decodes to empty bytes. An array with a null or unknown id yields null.
    """
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))

    def make_batch_fn() -> Callable[[pa.Array], pa.StructArray]:
        decoder = _build_decoder(broadcast_ranks.value)
        return lambda ids: pa.StructArray.from_arrays([decoder(ids)], ["decoded"])

    return with_batch_columns(
        df, coalesce("ids", array()), "decoded binary", make_batch_fn
    )


def _build_encoder(
    ranks: Mapping[bytes, int], pattern: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a batch encoder that merges each distinct piece once, grouping pieces by length."""
    pretokenize = regex.compile(pattern).findall
    tokens = _build_token_table(ranks)
    lookup_pair_rank = build_pair_rank_lookup(ranks)
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)

    def encode_pieces(pieces: pa.Array, width: int) -> pa.ListArray:
        if width == IS_TOKEN:
            return _to_list_array(
                pc.index_in(pieces, tokens), np.ones(len(pieces), int)
            )
        if width > WIDEST_ROW:
            return pa.array(
                [merge_piece(piece, ranks) for piece in pieces.to_pylist()],
                TOKEN_IDS_TYPE,
            )
        positions = np.arange(width)
        lengths = pc.binary_length(pieces).to_numpy()
        piece_bytes = pc.binary_join(_to_list_array(pieces, [len(pieces)]), b"")[
            0
        ].as_buffer()
        id_matrix = np.full((len(pieces), width), NO_TOKEN, np.int32)
        id_matrix[(positions > 0) & (positions <= lengths[:, None])] = byte_ids[
            np.frombuffer(piece_bytes, np.uint8)
        ]
        for start in range(0, len(id_matrix), MERGE_BATCH_SIZE):
            merge_batch(id_matrix[start : start + MERGE_BATCH_SIZE], lookup_pair_rank)
        return _to_list_array(
            id_matrix[id_matrix != NO_TOKEN],
            np.count_nonzero(id_matrix != NO_TOKEN, axis=1),
        )

    def encode_batch(texts: pa.Array) -> pa.ListArray:
        decoded_texts = (text.decode(errors="replace") for text in texts.to_pylist())
        pieces_per_text = [
            pa.array(pretokenize(text, concurrent=False), pa.binary())
            for text in decoded_texts
        ]
        pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
        distinct_pieces = pieces.dictionary
        widths = 2 ** np.ceil(
            np.log2(pc.binary_length(distinct_pieces).to_numpy() + 2)
        ).astype(int)
        widths[np.asarray(pc.is_in(distinct_pieces, tokens))] = IS_TOKEN
        groups = [
            encode_pieces(distinct_pieces.filter(widths == width), width)
            for width in np.unique(widths).tolist()
        ]
        grouped_positions = np.argsort(np.argsort(widths, kind="stable"))
        ids = (
            pa.chunked_array(groups, TOKEN_IDS_TYPE)
            .combine_chunks()
            .take(grouped_positions[pieces.indices])
        )
        text_offsets = np.cumsum([0, *map(len, pieces_per_text)])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    return encode_batch


def _to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def _build_token_table(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    """Return an array of token bytes indexed by id, with nulls for unused ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())


def _build_decoder(
    ranks: Mapping[bytes, int],
) -> Callable[[pa.ListArray], pa.BinaryArray]:
    tokens = _build_token_table(ranks)

    def decode_batch(sequences: pa.ListArray) -> pa.BinaryArray:
        ids = sequences.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        offsets = pc.subtract(sequences.offsets, sequences.offsets[0])
        token_bytes = pa.ListArray.from_arrays(
            offsets, tokens.take(pc.if_else(in_range, ids, None))
        )
        return pc.binary_join(token_bytes, b"")

    return decode_batch
