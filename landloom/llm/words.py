"""Dictionary-encoded words for batches of texts, and hashes that are stable across batches and machines."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from landloom.llm.batches import (
    rows_to_binary,
    flatten_bytes,
    factorize,
    concat_ranges,
    windows_at,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each integer."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _SPLITMIX):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def sequence_hashes(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each sequence of 32-bit symbols. Empty sequences hash to 0."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        mix64(concat_ranges(0, np.diff(offsets)) << 32 | symbols), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[offsets])


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Texts are split on ASCII whitespace; null texts have no words.

    Attributes:
        text: For each word, the index of its text in the batch.
        number: For each word, its index in the ``distinct`` vocabulary.
    """

    text: np.ndarray
    number: np.ndarray
    distinct: pa.Array
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts and dictionary-encode their words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        mask = pc.binary_length(words).to_numpy() > 0
        return cls(
            pc.list_parent_indices(word_lists).to_numpy()[mask],
            *factorize(words.filter(mask)),
            len(texts)
        )

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word integer ``values`` by text, or count the words in each text if ``values`` is omitted."""
        return np.bincount(self.text, values, self.text_count).astype(np.int64)

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start index of every n-gram that lies within a single text."""
        end_text_indices = self.text[n - 1 :]
        return np.flatnonzero(self.text[: len(end_text_indices)] == end_text_indices)

    def ngram_numbers(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Return batch-local n-gram IDs, which are equal if and only if the n-grams are equal."""
        return factorize(rows_to_binary(windows_at(self.number, starts, n)))[0]

    def ngram_hashes(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each start index."""
        word_hashes = sequence_hashes(*flatten_bytes(self.distinct))[self.number]
        hashes = word_hashes.copy()
        for offset in range(1, n):
            hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:]
        return mix64(hashes[starts])

    def padded_to(self, n: int) -> "Words":
        """Pad texts of 1 to ``n - 1`` words with empty strings so that each has exactly one n-gram."""
        counts = self.per_text()
        pad_counts = np.where(counts > 0, np.maximum(n - counts, 0), 0)
        insert_indices = np.repeat(np.cumsum(counts), pad_counts)
        return Words(
            np.insert(
                self.text,
                insert_indices,
                np.repeat(np.arange(self.text_count), pad_counts),
            ),
            np.insert(self.number, insert_indices, len(self.distinct)),
            pa.concat_arrays([self.distinct, pa.array([""], self.distinct.type)]),
            self.text_count,
        )
