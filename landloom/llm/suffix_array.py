"""Two-stage suffix sorting (Itoh and Tanaka, "An efficient method for in memory construction of suffix
arrays", 1999) for the block of bytes that a task holds in memory.

A suffix is *S-type* if it is smaller than its successor, the suffix one byte shorter, and *L-type* otherwise.
Only S-type suffixes are sorted by comparison. The order of L-type suffixes is induced from their successors.
"""

import numpy as np
import pyarrow.compute as pc

from landloom.llm.batches import rows_to_binary, run_starts, windows_at

_PADDING = 0xFF
_COMPARE_BATCH_SIZE = 1 << 12


def _pad_data(data: np.ndarray, depth: int) -> np.ndarray:
    """Append ``depth`` sentinel bytes. They sort after every valid UTF-8 byte, so the last suffix is S-type."""
    return np.concatenate([data, np.full(depth, _PADDING, np.uint8)])


def _l_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the L-type suffixes, whose first byte is greater than the next differing byte."""
    runs = run_starts(data)
    is_l_type = np.zeros(len(runs), dtype=bool)
    is_l_type[:-1] = data[runs[:-1]] > data[runs[1:]]
    return np.repeat(is_l_type, np.diff(runs, append=len(data)))


def _with_successors(mask: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
    """Extend ``mask`` with the successors that its suffixes are induced from, through the next S-type suffix."""
    positions = np.arange(len(mask), dtype=np.int32)
    last_selected = np.maximum.accumulate(np.where(mask, positions, -1))
    last_s_type = np.maximum.accumulate(np.where(is_l_type, -1, positions))
    return last_selected > np.concatenate([[-1], last_s_type])[:-1]


def _bucket_by_first_byte(
    data: np.ndarray, suffixes: np.ndarray
) -> dict[int, np.ndarray]:
    """Group suffixes by first byte, preserving their order within each bucket."""
    suffixes = suffixes[np.argsort(data[suffixes], kind="stable")]
    bucket_starts = run_starts(data[suffixes]).tolist()
    return {
        int(data[suffixes[a]]): suffixes[a:b]
        for a, b in zip(bucket_starts, [*bucket_starts[1:], None])
    }


def sort_suffixes(
    data: np.ndarray, depth: int, mask: np.ndarray | None = None
) -> np.ndarray:
    """Return the start offsets of the suffixes of ``data``, sorted by their first ``depth`` bytes.

    Args:
        mask: Boolean mask of the start offsets to return. Defaults to all of them.
    """
    mask = np.ones(len(data), dtype=bool) if mask is None else mask
    is_l_type = _l_type_mask(data)
    required = _with_successors(mask, is_l_type)
    s_suffixes = np.flatnonzero(required & ~is_l_type)
    order = pc.array_sort_indices(
        rows_to_binary(windows_at(_pad_data(data, depth), s_suffixes, depth))
    ).to_numpy()
    s_buckets = _bucket_by_first_byte(data, s_suffixes[order])

    # L-type suffixes sort first within a bucket. Each pass over them induces those that begin with
    # a longer run of the bucket's byte; scanning the whole bucket induces those of later buckets.
    induces = np.concatenate([[False], required & is_l_type])
    empty = np.zeros(0, np.int64)
    pending_by_byte: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets = [empty]
    for byte, pending in enumerate(pending_by_byte):
        if not pending and byte not in s_buckets:
            continue
        frontiers = [np.concatenate([empty, *pending])]
        while len(frontier := frontiers[-1]):
            previous = frontier[induces[frontier]] - 1
            frontiers.append(previous[data[previous] == byte])
        buckets.append(
            bucket := np.concatenate([*frontiers, s_buckets.get(byte, empty)])
        )
        previous = bucket[induces[bucket]] - 1
        for later_byte, induced in _bucket_by_first_byte(
            data, previous[data[previous] > byte]
        ).items():
            pending_by_byte[later_byte].append(induced)
    suffixes = np.concatenate(buckets)
    return suffixes[mask[suffixes]]


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair in ``suffixes``, capped at ``depth``."""
    padded = _pad_data(data, depth)
    lengths = [np.zeros(0, np.int64)]
    for start in range(0, len(suffixes) - 1, _COMPARE_BATCH_SIZE):
        prefixes = windows_at(
            padded, suffixes[start : start + _COMPARE_BATCH_SIZE + 1], depth + 1
        )
        mismatches = prefixes[1:] != prefixes[:-1]
        mismatches[:, depth] = True
        lengths.append(mismatches.argmax(axis=1))
    return np.minimum(
        np.concatenate(lengths), len(data) - np.maximum(suffixes[1:], suffixes[:-1])
    )
