"""Exact inner-product nearest neighbour search over sparse vectors, using a block-max inverted index.

Indexed vectors are partitioned into blocks, and the index stores each term's maximum weight per block (Ding and
Suel, "Faster top-k document retrieval using block-max indexes", 2011). This gives an upper bound on a query's score
in each block. Blocks are scanned in descending order of upper bound until none can improve the query's top k.
"""

from dataclasses import dataclass

import numpy as np

from landloom.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_by_size,
)

# Quantize similarities so that ties don't depend on floating-point summation order.
_QUANTIZATION_STEPS = 1 << 30
_BATCH_CELLS = 1 << 21


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format. Entries have a positive ``weight`` and are sorted by ``term`` within each row."""

    offsets: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def row(self) -> np.ndarray:
        """The row index of each entry."""
        return parent_indices(np.diff(self.offsets))

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select the rows at ``indices``, in the given order."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.term[entries], self.weight[entries]
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by (term, block), with each pair's offset in ``starts`` and maximum weight in ``maxima``.

    Attributes:
        rows: The original row id at each index position. Rows are clustered by their highest-weight term to
            tighten the upper bounds.
    """

    rows: np.ndarray
    block_size: int
    maxima: np.ndarray
    starts: np.ndarray
    slot: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls, vectors: SparseRows, term_count: int, block_size: int = 128
    ) -> "BlockMaxIndex":
        """Build an index over the non-empty rows."""
        nonempty_rows = np.flatnonzero(np.diff(vectors.offsets))
        top_terms = vectors.term[
            np.lexsort((-vectors.weight, vectors.row))[vectors.offsets[nonempty_rows]]
        ]
        row_ids = nonempty_rows[np.argsort(top_terms, kind="stable")]
        sorted_vectors = vectors.take(row_ids)
        block_count = len(row_ids) // block_size + 1
        block, slot = np.divmod(sorted_vectors.row, block_size)
        term_block_keys = sorted_vectors.term * block_count + block
        maxima = np.zeros(term_count * block_count)
        np.maximum.at(maxima, term_block_keys, sorted_vectors.weight)
        order = np.argsort(term_block_keys, kind="stable")
        return cls(
            np.pad(row_ids, (0, block_count * block_size - len(row_ids))),
            block_size,
            maxima.reshape(term_count, block_count),
            lengths_to_offsets(
                np.bincount(term_block_keys, minlength=len(maxima))
            ).astype(np.int32),
            slot[order],
            sorted_vectors.weight[order],
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row ids and similarities per query, best first, breaking ties by lowest row id.

        If fewer than ``k`` rows share a term with the query, results are padded with row id -1 and similarity 0.
        """
        top_k = np.zeros((len(queries), k), np.int64)
        nonempty_ids = np.flatnonzero(lengths := np.diff(queries.offsets))
        for chunk in chunk_by_size(
            lengths[nonempty_ids],
            _BATCH_CELLS // max(self.maxima.shape[1], self.block_size),
        ):
            top_k[nonempty_ids[chunk]] = self._search(
                queries.take(nonempty_ids[chunk]), k
            )
        similarity = (top_k >> 32) / _QUANTIZATION_STEPS
        return np.where(similarity > 0, ~top_k & 0xFFFFFFFF, -1), similarity

    def _search(self, queries: SparseRows, k: int) -> np.ndarray:
        """Run a vectorized top-k search. Each hit packs its similarity (high bits) and inverted row id (low 32)."""
        upper_bounds = np.add.reduceat(
            self.maxima[queries.term] * queries.weight[:, None], queries.offsets[:-1]
        )
        top_k = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            max_scores = np.ceil(
                upper_bounds[active, blocks[active]] * _QUANTIZATION_STEPS
            )
            active = active[max_scores >= np.maximum(top_k[active, -1] >> 32, 1)]
            if not len(active):
                break
            scores = np.rint(
                self._scores(queries.take(active), blocks[active]) * _QUANTIZATION_STEPS
            ).astype(np.int64)
            hits = (
                scores << 32
                | ~self.rows.reshape(-1, self.block_size)[blocks[active]] & 0xFFFFFFFF
            )
            top_k[active] = np.sort(np.hstack([top_k[active], hits]), axis=1)[
                :, : -k - 1 : -1
            ]
        return top_k

    def _scores(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query with every row in its corresponding block."""
        term_block_keys = queries.term * self.maxima.shape[1] + blocks[queries.row]
        lengths = self.starts[term_block_keys + 1] - self.starts[term_block_keys]
        postings = concat_ranges(self.starts[term_block_keys], lengths)
        output_indices = (
            np.repeat(queries.row * self.block_size, lengths) + self.slot[postings]
        )
        products = np.repeat(queries.weight, lengths) * self.weight[postings]
        return np.bincount(
            output_indices, products, len(queries) * self.block_size
        ).reshape(len(queries), -1)
