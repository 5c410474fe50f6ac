"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Text is pre-tokenized into pieces with a regex. Within each piece, the adjacent token pair with the lowest
rank is merged, leftmost first, until no mergeable pair remains. A segment tree over the piece's byte
positions keeps that pair at its root. Each merge updates three leaves, so encoding a piece of n bytes
takes O(n log n), even for very long pieces.

The letter and number classes depend on the Unicode version of the ``regex`` package. A tokenizer with older
Unicode tables splits differently around characters added in later versions.
"""

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from landloom.llm.batches import (
    make_batch_udf,
    flatten_bytes,
    to_list_array,
    factorize,
    lengths_to_offsets,
    concat_ranges,
)

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Leaves are packed as ``rank << 32 | position``, so the minimum is the leftmost pair with the lowest rank.
_POSITION_MASK = (1 << 32) - 1
_NO_RANK = 1 << 30
_NO_PAIR = _NO_RANK << 32
_REMOVED = -1

_BATCH_BYTES = 1 << 22
_FOREST_LEAVES = 1 << 16
_MIN_FOREST_SIZE = 24


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer in which each token's rank is also its id.

    Attributes:
        tokens: Token bytes indexed by id; null for unused ids.
        pairs: All mergeable id pairs, packed as ``left << 32 | right``.
        pair_ranks: The merged token's rank for each pair, followed by the ``_NO_RANK`` sentinel.
    """

    pattern: str
    ranks: dict[bytes, int]
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Build a tokenizer. ``ranks`` must cover all 256 bytes, and ``pattern`` must have no capturing groups."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(pattern).groups:
            raise ValueError("Write the groups of a split pattern as (?:...)")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        pairs = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        return cls(
            pattern,
            ranks,
            pa.array(
                [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
                pa.binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            pd.Index(list(pairs), dtype=np.int64),
            np.array([*pairs.values(), _NO_RANK]),
        )

    def encode(self, text: Column | str, verify: bool = False) -> Column:
        """Encode a text column to token ids, without special tokens. Null or empty text yields an empty array.

        Characters that the split pattern doesn't match are dropped. With ``verify``, the ids are decoded in the
        same task, and an error is raised if they don't round-trip to the original text.
        """
        return make_batch_udf(
            self._encode_verified if verify else self.encode_batch,
            "array<int>",
            _BATCH_BYTES,
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes; a null or unknown id raises an error."""
        return make_batch_udf(self.decode_batch, "binary")(ids)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts, deduplicating pieces so that each is merged only once."""
        pretokenize = regex.compile(self.pattern).findall
        pieces = [
            pa.array(pretokenize(text or ""), pa.binary()) for text in texts.to_pylist()
        ]
        codes, unique_pieces = factorize(pa.concat_arrays(pieces))
        encoded = self._encode_pieces(unique_pieces).take(codes)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(lengths_to_offsets([*map(len, pieces)])),
            encoded.values,
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode a batch of id lists."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("An id is null or not in the vocabulary")
        return pc.binary_join(
            to_list_array(tokens, pc.list_value_length(ids).fill_null(0).to_numpy()),
            b"",
        )

    def _encode_verified(self, texts: pa.Array) -> pa.ListArray:
        ids = self.encode_batch(texts)
        if not self.decode_batch(ids).equals(texts.cast(pa.binary()).fill_null(b"")):
            raise ValueError(
                "Some ids don't decode to their text; the split pattern must match every character"
            )
        return ids

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Look up pieces that are already tokens and merge the rest, batched by segment tree depth."""
        token_ids = pc.index_in(pieces, self.tokens)
        is_token = token_ids.is_valid().to_numpy(zero_copy_only=False)
        indices = [np.flatnonzero(is_token)]
        encoded = [to_list_array(token_ids.drop_null(), np.ones(is_token.sum(), int))]
        depths = np.frexp(np.maximum(pc.binary_length(pieces).to_numpy() - 1, 1))[1]
        for depth in np.unique(depths[~is_token]).tolist():
            bucket = np.flatnonzero(~is_token & (depths == depth))
            batch_size = max(_FOREST_LEAVES >> depth, 1)
            for batch_indices in np.split(
                bucket, np.arange(batch_size, len(bucket), batch_size)
            ):
                indices.append(batch_indices)
                if len(batch_indices) >= _MIN_FOREST_SIZE:
                    encoded.append(
                        self._merge_together(pieces.take(batch_indices), depth)
                    )
                else:
                    merged = [
                        self._merge_alone(piece)
                        for piece in pieces.take(batch_indices).to_pylist()
                    ]
                    encoded.append(pa.array(merged, pa.list_(pa.int32())))
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(indices)))

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece, tracking its tokens in a doubly linked list indexed by start position."""
        size, get_rank = len(piece), self.ranks.get
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [_NO_PAIR] * (2 * size + 2)

        def update_tree(position: int, is_active: bool = True) -> None:
            has_pair = is_active and next_pos[position] < size
            rank = (
                get_rank(piece[position : next_pos[next_pos[position]]], _NO_RANK)
                if has_pair
                else _NO_RANK
            )
            node = size + position
            min_key = rank << 32 | position
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for position in range(size):
            update_tree(position)
        while tree[1] < _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update_tree(right, is_active=False)
            update_tree(left)
            if left:
                update_tree(prev_pos[left])

        ids, position = [], 0
        while position < size:
            ids.append(self.ranks[piece[position : next_pos[position]]])
            position = next_pos[position]
        return ids

    def _merge_together(self, pieces: pa.Array, depth: int) -> pa.ListArray:
        """Apply vectorized BPE merges to pieces of at most ``2 ** depth`` bytes, with one segment tree per piece.

        All arrays are flat, with ``2 * width`` slots per piece. The slots on either side of a piece's
        tokens are empty and act as sentinels, so piece boundaries need no special handling.
        """
        data, offsets = flatten_bytes(pieces)
        width = 1 << depth
        base_offsets = np.arange(len(pieces)) * 2 * width
        slots = np.arange(len(pieces) * 2 * width)
        byte_slots = concat_ranges(base_offsets, np.diff(offsets))
        ids = np.full(len(slots), _REMOVED)
        next_pos = slots + 1
        prev_pos = slots - 1
        ids[byte_slots] = self.byte_ids[data]

        def compute_leaf_keys(pos: np.ndarray) -> np.ndarray:
            return (
                self.pair_ranks[
                    self.pairs.get_indexer(ids[pos] << 32 | ids[next_pos[pos]])
                ]
                << 32
                | pos
            )

        def update_trees(pos: np.ndarray, min_keys: np.ndarray) -> None:
            base, node = pos & -width, pos % width + width
            for _ in range(depth):
                tree[slot := base + node] = min_keys
                node = node >> 1
                min_keys = np.minimum(min_keys, tree[slot ^ 1])
            tree[base + 1] = min_keys

        tree = np.full(len(slots), _NO_PAIR)
        tree[byte_slots + width] = compute_leaf_keys(byte_slots)
        piece_trees = tree.reshape(len(pieces), -1)
        for level in (1 << power for power in reversed(range(depth))):
            children = piece_trees[:, 2 * level : 4 * level]
            piece_trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(base_offsets := base_offsets[tree[base_offsets + 1] < _NO_PAIR]):
            left = tree[base_offsets + 1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = tree[base_offsets + 1] >> 32, _REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update_trees(right, np.full(len(right), _NO_PAIR))
            for changed_pos in (left, prev_pos[left[left > base_offsets]]):
                update_trees(changed_pos, compute_leaf_keys(changed_pos))

        is_active = ids != _REMOVED
        return to_list_array(
            ids[is_active].astype(np.int32),
            is_active.reshape(len(pieces), -1).sum(axis=1),
        )
