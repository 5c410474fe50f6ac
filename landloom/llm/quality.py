"""Score text quality with count-based heuristic rules and a calibrated logistic regression on hashed n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from landloom.llm.batches import (
    make_batch_udf,
    flatten_bytes,
    factorize,
    parent_indices,
    run_starts,
    slice_batches,
    to_struct_array,
    with_struct_fields,
)
from landloom.llm.fitting import Calibration, labelled_sample, minimize, sigmoid
from landloom.llm.words import GOLDEN_GAMMA, Words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)

_REPEAT_WINDOW = 3
_BUCKET_BITS = 16
_NUM_FEATURES = (len(WORD_ORDERS) + len(CHARACTER_ORDERS)) << _BUCKET_BITS
_BATCH_BYTES = 1 << 18
_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, quality_score double"""


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_row = pc.split_pattern(texts, "\n")
    lines = lines_by_row.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = np.sort(
        pc.list_parent_indices(lines_by_row).to_numpy()[non_blank] << 32
        | factorize(lines.filter(non_blank))[0]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_words_in_repeats(words: Words) -> np.ndarray:
    starts = words.ngram_starts(_REPEAT_WINDOW)
    text_ngram_ids, _ = factorize(
        words.text[starts] << 32 | words.ngram_numbers(starts, _REPEAT_WINDOW)
    )
    repeat_starts = starts[np.bincount(text_ngram_ids)[text_ngram_ids] > 1]
    in_repeat = np.zeros(len(words.text), dtype=bool)
    in_repeat[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return words.per_text(in_repeat)


def text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the exact per-text counts for the heuristic rules; see ``QualityModel.judge``."""
    data, offsets = flatten_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    return {
        "n_words": words.per_text(),
        "word_chars": words.per_text(
            pc.utf8_length(words.distinct).to_numpy()[words.number]
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeats(words),
    }


@dataclass(frozen=True)
class HashedNgrams:
    """A sparse feature matrix with one row per text, stored as runs of ``run_length`` entries for row ``run_text``.

    Each n-gram order has its own hash buckets. A bucket's value is the square root of its relative frequency
    among the text's n-grams, so the vector norm does not depend on text length.
    """

    feature: np.ndarray
    value: np.ndarray
    run_text: np.ndarray
    run_length: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array, words: Words) -> "HashedNgrams":
        """Hash the word and character n-grams of at most 65,536 texts."""
        ngram_groups = [
            (words.text[starts := words.ngram_starts(n)], words.ngram_hashes(starts, n))
            for n in WORD_ORDERS
        ]
        code_points = np.frombuffer(
            flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        text_indices = parent_indices(pc.utf8_length(texts).fill_null(0).to_numpy())
        hashes = code_points * GOLDEN_GAMMA
        for n in range(2, max(CHARACTER_ORDERS) + 1):
            hashes = (hashes[:-1] + code_points[n - 1 :]) * GOLDEN_GAMMA
            if n in CHARACTER_ORDERS:
                same_text = text_indices[: len(hashes)] == text_indices[n - 1 :]
                ngram_groups.append(
                    (text_indices[n - 1 :][same_text], hashes[same_text])
                )

        parts = []
        for group, (ngram_rows, hashes) in enumerate(ngram_groups):
            keys = np.sort(
                ngram_rows.astype(np.uint32) << _BUCKET_BITS
                | (hashes >> 64 - _BUCKET_BITS).astype(np.uint32)
            )
            key_starts = run_starts(keys)
            row, bucket = np.divmod(keys[key_starts], 1 << _BUCKET_BITS)
            frequencies = (
                np.diff(key_starts, append=len(keys)) / np.bincount(ngram_rows)[row]
            )
            row_starts = run_starts(row)
            values = np.sqrt(frequencies, dtype=np.float32)
            parts.append(
                (
                    bucket + (group << _BUCKET_BITS),
                    values,
                    row[row_starts],
                    np.diff(row_starts, append=len(row)),
                )
            )
        return cls(*map(np.concatenate, zip(*parts)), len(texts))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, a vector with one weight per feature."""
        sums = np.add.reduceat(
            weights.take(self.feature) * self.value,
            np.cumsum(self.run_length) - self.run_length,
        )
        return np.bincount(self.run_text, sums, self.text_count)

    def add_transposed(self, row_values: np.ndarray, out: np.ndarray) -> None:
        """Multiply the transpose by ``row_values`` (one per text) and add the result to ``out`` in place."""
        np.add.at(
            out,
            self.feature,
            np.repeat(row_values[self.run_text], self.run_length) * self.value,
        )


def _hash_ngrams(texts: pa.ChunkedArray) -> list[HashedNgrams]:
    return [
        HashedNgrams.of(batch, Words.of(batch))
        for batch in slice_batches(texts.chunks, _BATCH_BYTES)
    ]


def _margins(blocks: list[HashedNgrams], weights: np.ndarray) -> np.ndarray:
    return (
        np.concatenate([np.zeros(0), *(block.times(weights) for block in blocks)])
        + weights[-1]
    )


def _fit_logistic_regression(
    blocks: list[HashedNgrams], labels: np.ndarray, l2_penalty: float, max_iter: int
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return the feature weights followed by the intercept."""
    block_ends = np.cumsum([block.text_count for block in blocks], dtype=int)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = _margins(blocks, weights)
        errors = sigmoid(margins) - labels
        gradient = l2_penalty * weights
        gradient[-1] += errors.sum()
        for block, block_errors in zip(blocks, np.split(errors, block_ends)):
            block.add_transposed(block_errors, gradient)
        return (np.logaddexp(0, margins) - labels * margins).sum() + l2_penalty * (
            weights @ weights
        ) / 2, gradient

    return minimize(loss_and_gradient, _NUM_FEATURES + 1, max_iter)


def _collect_up_to_bytes(sample_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect as many untruncated texts from the sample as fit in ``max_bytes``, ordered by ``draw``."""
    eligible_df = sample_df.withColumn("bytes", octet_length("text")).where(
        col("bytes") <= max_bytes // 8
    )
    sizes = eligible_df.select("draw", "bytes").toArrow().sort_by("draw")
    overflow_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
    ]
    return (
        (
            eligible_df.where(col("draw") < int(overflow_keys[0]))
            if len(overflow_keys)
            else eligible_df
        )
        .toArrow()
        .sort_by("draw")
    )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression whose calibrated output is the probability that a text is high quality."""

    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        max_per_class: int = 2500,
        max_bytes: int = 1 << 24,
        l2_penalty: float = 0.02,
        max_iter: int = 50,
    ) -> "QualityModel":
        """Train on the documents that ``labels`` marks as high (1) or low (0) quality.

        A fifth of each class is held out for calibration. Without any labelled text
        every score is 0.5, so only the heuristic rules decide which texts are kept.

        Args:
            max_per_class: Maximum number of texts sampled per class.
            max_bytes: Maximum total size of the sampled texts. Texts over an eighth of this size are skipped.
            l2_penalty: L2 regularization strength.
            max_iter: Maximum number of optimizer iterations.
        """
        sample_df, prior = labelled_sample(
            docs, labels, label_column, max_per_class, id_column, text_column
        )
        rows = _collect_up_to_bytes(sample_df, max_bytes).sort_by(
            [("label", "ascending"), ("draw", "ascending")]
        )
        is_holdout = np.arange(len(rows)) % 5 == 4
        targets = rows["label"].to_numpy()
        weights = _fit_logistic_regression(
            _hash_ngrams(rows["text"].filter(~is_holdout)),
            targets[~is_holdout],
            l2_penalty,
            max_iter,
        )
        holdout_margins = _margins(
            _hash_ngrams(rows["text"].filter(is_holdout)), weights
        )
        return cls(
            weights,
            Calibration.fit(
                holdout_margins[:, None],
                targets[is_holdout],
                prior,
                usual=Calibration(np.ones(1), 0.0),
            ),
        )

    def judge(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Score each full text, adding or replacing these columns without a shuffle. Null is treated as empty text.

        - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
        - ``n_symbols``: the number of characters from the set ``#*$%&|<>``.
        - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: the number of words covered by a word trigram that occurs more than once in the text.
        - ``base_failed``: whether there are fewer than 50 words, or over half of them are in repeated trigrams.
        - ``quality_score``: the probability that the text is high quality.
        - ``kept``: whether the heuristic rules pass and the score is at least ``threshold``.
        """

        def score_batch(texts: pa.Array) -> pa.StructArray:
            words = Words.of(texts)
            counts = text_counts(texts, words)
            is_repetitive = (
                100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
            )
            failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
            score = self.calibration.probability(
                _margins([HashedNgrams.of(texts, words)], self.weights)[:, None]
            )
            return to_struct_array(
                **counts,
                base_failed=failed,
                kept=~failed & (score >= threshold),
                quality_score=score,
            )

        return with_struct_fields(
            docs, make_batch_udf(score_batch, _RESULT_SCHEMA, _BATCH_BYTES)(text_column)
        )
