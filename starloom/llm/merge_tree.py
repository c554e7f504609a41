"""Apply byte pair encoding (BPE) merges to a piece: lowest rank first, leftmost on ties.

A min segment tree over the byte positions stores ``rank * width + position`` for the pair starting
at each position, so its root is always the next merge. A merge updates three leaves: those of the
pair's left token, its right token and the preceding token.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd

NO_MERGE = 2**31
NO_TOKEN = -1

PairRanks = Callable[[np.ndarray, np.ndarray], np.ndarray]


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids for a single piece of any length."""
    size, get_rank = len(piece), ranks.get
    width = 1 << (size - 1).bit_length()
    sentinel = NO_MERGE * width
    tree = [sentinel] * (2 * width)
    for pos in range(size - 1):
        tree[width + pos] = get_rank(piece[pos : pos + 2], NO_MERGE) * width + pos
    for node in range((width + size) // 2 - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(pos: int, rank: int) -> None:
        node, min_key = width + pos, rank * width + pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    while tree[1] < sentinel:
        pos = tree[1] % width
        right_pos = next_pos[pos]
        next_pos[pos] = end = next_pos[right_pos]
        prev_pos[end] = pos
        update(right_pos, NO_MERGE)
        if pos:
            update(prev_pos[pos], get_rank(piece[prev_pos[pos] : end], NO_MERGE))
        update(
            pos,
            get_rank(piece[pos : next_pos[end]], NO_MERGE) if end < size else NO_MERGE,
        )

    ids, pos = [], 0
    while pos < size:
        ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids


def merge_batch(ids: np.ndarray, get_ranks: PairRanks) -> None:
    """Apply vectorized merges to a batch, with one tree per piece. Faster for short pieces.

    Each row holds a piece's byte token ids, padded with ``NO_TOKEN`` at both ends to a power-of-two
    width. ``ids`` is modified in place: the right token of each merged pair becomes ``NO_TOKEN``.
    """
    batch_size, width = ids.shape
    positions = np.arange(width, dtype=np.int16)
    trees = np.full((batch_size, 2 * width), NO_MERGE * width)
    trees[:, width:-1] = get_ranks(ids[:, :-1], ids[:, 1:]) * width + positions[:-1]
    for node in range(width - 1, 0, -1):
        np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1], out=trees[:, node])
    nodes = trees.reshape(-1)

    def update(rows: np.ndarray, pos: np.ndarray, rank: np.ndarray | int) -> None:
        tree_offset = rows * 2 * width
        node = width + pos
        min_key = rank * np.int64(width) + pos
        for _ in range(width.bit_length()):
            flat_index = tree_offset + node
            nodes[flat_index] = min_key
            node = node >> 1
            min_key = np.minimum(min_key, nodes[flat_index ^ 1])

    prev_pos, next_pos = (
        np.tile(positions + step, (batch_size, 1)) for step in (-1, 1)
    )
    rows = np.arange(batch_size)
    while len(rows := rows[trees[rows, 1] < NO_MERGE * width]):
        token, pos = np.divmod(trees[rows, 1], width)
        start = prev_pos[rows, pos]
        right_pos = next_pos[rows, pos]
        next_pos[rows, pos] = end = next_pos[rows, right_pos]
        prev_pos[rows, end] = pos
        ids[rows, pos], ids[rows, right_pos] = token, NO_TOKEN
        update(rows, right_pos, NO_MERGE)
        update(rows, start, get_ranks(ids[rows, start], token))
        update(rows, pos, get_ranks(token, ids[rows, end]))


def build_pair_rank_lookup(ranks: Mapping[bytes, int]) -> PairRanks:
    """Build a function that maps adjacent token ids to the rank of their concatenated bytes."""
    pair_ranks = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    pair_index = pd.Index(list(pair_ranks), dtype="int64")
    rank_values = np.array([*pair_ranks.values(), NO_MERGE])

    def get_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        return rank_values[pair_index.get_indexer(pair_keys.reshape(-1))].reshape(
            pair_keys.shape
        )

    return get_ranks
