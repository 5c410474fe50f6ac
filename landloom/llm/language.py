"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the number of byte n-grams (1 to 4 bytes) they
share, normalized so that a text's kernel with itself is 1. Languages are classified one-vs-rest with
kernel ridge regression, restricted to a few landmark texts (Williams and Seeger, "Using the Nyström
method to speed up kernel machines", 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, row_number, xxhash64

from landloom.llm.batches import (
    make_batch_udf,
    flatten_bytes,
    parent_indices,
    run_starts,
    slice_batches,
    to_struct_array,
    with_struct_fields,
)
from landloom.llm.staging import stage_to_parquet
from landloom.operators.lookup import Lookup

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_LANDMARK_BYTES = 1 << 14
_BATCH_BYTES = 1 << 17
_ROW_BITS = 7
_BATCH_ROWS = 1 << _ROW_BITS


@dataclass(frozen=True)
class Spectrum:
    """Binary n-gram features for a batch of texts: ``presence`` has a row per text and a column per n-gram."""

    grams: np.ndarray
    presence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spectrum":
        """Lowercase up to 128 texts and extract their n-grams, each encoded as a 1 followed by its bytes."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        text_ids = parent_indices(np.diff(offsets))
        codes = np.ones(len(data) + 1, np.int64)
        pairs_by_length = []
        for shift in range(_MAX_NGRAM_LENGTH):
            codes = codes[:-1] << 8 | data[shift:]
            pairs = np.sort(
                (codes << _ROW_BITS | text_ids[shift:])[
                    text_ids[: len(codes)] == text_ids[shift:]
                ]
            )
            pairs_by_length.append(pairs[run_starts(pairs)])
        pairs = np.concatenate(pairs_by_length)
        starts = run_starts(pairs >> _ROW_BITS)
        presence = np.zeros((len(starts), len(texts)), dtype=bool)
        presence[
            parent_indices(np.diff(starts, append=len(pairs))), pairs % _BATCH_ROWS
        ] = True
        return cls(pairs[starts] >> _ROW_BITS, presence.T)

    def norms(self) -> np.ndarray:
        """Return the L2 norms of the presence vectors as a column vector, using 1 for an empty text."""
        return np.sqrt(np.maximum(np.count_nonzero(self.presence, axis=1), 1))[:, None]

    def shared_with(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``presence`` columns whose n-grams are in the sorted ``grams``, and their indices in it."""
        indices = np.searchsorted(grams, self.grams) % len(grams)
        is_shared = grams[indices] == self.grams
        return self.presence[:, is_shared], indices[is_shared]


@dataclass(frozen=True)
class Landmarks:
    """The presence vectors of the landmark texts, stored as one bit-packed row per n-gram."""

    grams: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Landmarks":
        """Build one landmark per text. The texts must be non-empty."""
        grams_per_text = [
            Spectrum.of(text).grams for text in slice_batches([texts], max_rows=1)
        ]
        grams = np.unique(np.concatenate(grams_per_text))
        bits = np.zeros((len(grams), (len(grams_per_text) + 7) // 8), np.uint8)
        for landmark, text_grams in enumerate(grams_per_text):
            bits[np.searchsorted(grams, text_grams), landmark // 8] |= (
                128 >> landmark % 8
            )
        return cls(
            grams, bits, np.sqrt([len(text_grams) for text_grams in grams_per_text])
        )

    def _presence(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self.bits[indices], axis=1, count=len(self.norms)).astype(
            np.float32
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix between the texts and the landmarks."""
        spectrum = Spectrum.of(texts)
        presence, indices = spectrum.shared_with(self.grams)
        return (
            presence.astype(np.float32)
            @ self._presence(indices)
            / spectrum.norms()
            / self.norms
        )

    def _blocks(self, block_size: int = 1 << 13) -> Iterator[np.ndarray]:
        return (
            self._presence(slice(start, start + block_size))
            for start in range(0, len(self.grams), block_size)
        )

    def own_kernel(self) -> np.ndarray:
        """Return the kernel matrix between all pairs of landmarks."""
        return sum(block.T @ block for block in self._blocks()) / np.outer(
            self.norms, self.norms
        )

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Precompute n-gram weights from the landmark coefficients, so that scoring is a single matrix product."""
        return np.vstack(
            [block @ (coefficients / self.norms[:, None]) for block in self._blocks()]
        )


def _training_sample(examples: DataFrame, per_language: int) -> DataFrame:
    """Sample about ``per_language`` distinct texts containing a letter per language, with their hash in ``draw``."""
    rates = Lookup.of(
        examples.groupBy("lang").agg((lit(per_language) / F.count("*")).alias("rate"))
    )
    with_rate = rates.join(examples.withColumn("draw", xxhash64("text")), "lang")
    sample = with_rate.where("pmod(draw, 1000000007) < rate * 1000000007").where(
        col("text").rlike(r"\p{L}")
    )
    return stage_to_parquet(
        sample.select("lang", "text", "draw").distinct(), "language-sample"
    )


def _choose_landmarks(sample: DataFrame, count: int) -> Landmarks:
    """Select landmarks round-robin across languages. Long texts rank last to keep the model small."""
    window = Window.partitionBy("lang").orderBy(
        octet_length("text") > _LANDMARK_BYTES, "draw"
    )
    ranked = sample.withColumn("turn", row_number().over(window)).where(
        col("turn") <= count
    )
    return Landmarks.of(
        pa.array(
            [row.text for row in ranked.orderBy("turn", "lang").limit(count).collect()]
        )
    )


def _normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: list[str]
) -> np.ndarray:
    """Sum ``[K'K | K'Y]`` over all partitions, for the sample's kernel matrix ``K`` and one-hot targets ``Y``."""
    num_landmarks = len(landmarks.norms)
    width = len(landmarks.norms) + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_landmarks, width))
        for batch in batches:
            kernels = np.vstack(
                [
                    *map(
                        landmarks.kernel,
                        slice_batches([batch["text"]], _BATCH_BYTES, _BATCH_ROWS),
                    )
                ]
            )
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            total += kernels.T @ np.hstack([kernels, targets])
        if total.any():
            yield pa.record_batch(
                {"landmark": np.arange(num_landmarks), "sums": pa.array(list(total))}
            )

    sum_sql = f"aggregate(collect_list(sums), array_repeat(0D, {width}), (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    partials = sample.select("lang", "text").mapInArrow(
        sum_partition, "landmark long, sums array<double>"
    )
    return np.array(
        [
            sums
            for _, sums in sorted(
                partials.groupBy("landmark").agg(expr(sum_sql)).collect()
            )
        ]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest language classifier, stored as a weight per language for each landmark n-gram."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        per_language: int = 2000,
        landmarks: int = 256,
        ridge: float = 0.01,
    ) -> "LanguageModel":
        """Train on the rows that have a language label and a text containing a letter. Duplicate texts count once.

        Args:
            per_language: The upper bound on the expected training sample size per language.
            landmarks: The number of sampled texts to use as landmarks; raised to at least four per language.
            ridge: The L2 regularization strength.
        """
        examples = docs.select(col(lang).alias("lang"), col(text).alias("text")).where(
            "lang IS NOT NULL"
        )
        sample = _training_sample(examples, per_language)
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return cls([UNDETERMINED], np.zeros(1, np.int64), np.zeros((1, 1)))

        basis = _choose_landmarks(sample, max(landmarks, 4 * len(languages)))
        ktk, kty = np.hsplit(
            _normal_equations(sample, basis, languages), [len(basis.norms)]
        )
        coefficients = np.linalg.lstsq(
            ktk + ridge * basis.own_kernel(), kty, rcond=1e-12
        )[0]
        return cls(languages, basis.grams, basis.gram_weights(coefficients))

    def _predict_batch(self, texts: pa.Array) -> pa.StructArray:
        spectrum = Spectrum.of(texts)
        presence, indices = spectrum.shared_with(self.grams)
        scores = (
            presence.astype(np.float64) @ self.weights[indices] / spectrum.norms()
        ).round(6)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
        )

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace ``lang_pred`` and ``score``: the top language for the whole text and its score in [0, 1].

        A text that is null or has no letters gets 'und' with score 0, as does every text if the training set
        was empty. Ties go to the language that sorts first. Keeps every row and requires no shuffle.
        """
        predict_udf = make_batch_udf(
            self._predict_batch,
            "lang_pred string, score double",
            _BATCH_BYTES,
            _BATCH_ROWS,
        )
        return with_struct_fields(docs, predict_udf(text))
