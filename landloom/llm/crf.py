"""A linear-chain conditional random field over word shape features (Lafferty, McCallum and Pereira, 2001).

Sequences are processed in batches. They are packed in time-major order, longest first, so that each time step
of Viterbi or forward-backward is a single vectorized operation over the sequences that are still active.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landloom.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from landloom.llm.fitting import minimize
from landloom.llm.words import Words, mix64, sequence_hashes

CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
SURROUNDING_PUNCTUATION = ".,;:!?\"'"

_MAX_CHAIN_LENGTH = 1 << 11
_LENGTH_BINS = (2, 3, 4, 6, 12, 16, 24)
_MAX_SHAPE_LENGTH = 8
_MAX_NUMBER_LENGTH = 12


def _character_class(code_point: int) -> int:
    """Map capitals to 'X', other letters to 'x' and digits to 'd'. All other characters are unchanged."""
    category = unicodedata.category(chr(code_point))
    return ord(
        {"Lu": "X", "Lt": "X", "Nd": "d"}.get(
            category, "x" if category[0] in "LM" else chr(code_point)
        )
    )


def shape_features(words: pa.Array, cues: dict[str, int]) -> np.ndarray:
    """Return a matrix of feature hashes with five rows and one column per word.

    The features are the word shape (``Xx.`` for "Road."), the shape with digit run lengths, the character types
    with the binned word length, the last character's class, and the group of the leading cue word, if any.
    Shapes with more than ``_MAX_SHAPE_LENGTH`` character class runs share a single hash.
    """
    code_points = np.frombuffer(
        flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lookup = np.bincount(code_points)
    lookup[lookup > 0] = [
        _character_class(code_point) for code_point in np.flatnonzero(lookup).tolist()
    ]
    lengths = pc.utf8_length(words).to_numpy()
    starts = run_starts(classes := lookup[code_points], parent_indices(lengths))
    runs = classes[starts]
    offsets = np.searchsorted(starts, lengths_to_offsets(lengths))
    digit_counts = (runs == ord("d")) * np.minimum(
        np.diff(starts, append=len(code_points)), _MAX_NUMBER_LENGTH
    )
    is_short_shape = np.diff(offsets) <= _MAX_SHAPE_LENGTH
    flags = np.bitwise_or.reduceat(
        (runs == ord("X")) + 2 * (runs == ord("x")) + 4 * (digit_counts > 0),
        offsets[:-1],
    )

    prefixes = pc.list_element(
        pc.split_pattern(pc.utf8_lower(words), "=", max_splits=1), 0
    )
    cue_ids = pc.index_in(
        pc.ascii_trim(prefixes, SURROUNDING_PUNCTUATION),
        pa.array(list(cues), words.type),
    ).fill_null(-1)
    features = [
        sequence_hashes(runs, offsets) * is_short_shape,
        sequence_hashes(runs + (digit_counts << 24), offsets) * is_short_shape,
        np.digitize(lengths, _LENGTH_BINS) << 3 | flags,
        runs[offsets[1:] - 1],
        np.array([*cues.values(), -1])[cue_ids.to_numpy()] + 1,
    ]
    return np.array(
        [mix64(feature) + np.uint64(row) for row, feature in enumerate(features)]
    )


@dataclass(frozen=True)
class Chains:
    """Word sequences packed in time-major order: the first word of each, then the second of each, and so on.

    Attributes:
        word: The original index of the word at each packed position.
        context: The word id for each offset in ``CONTEXT_OFFSETS`` and each packed position; -1 outside the text.
        steps: The (current, previous) slices of packed positions for each time step after the first.
    """

    word: np.ndarray
    context: list[np.ndarray]
    steps: list[tuple[slice, slice]]

    @classmethod
    def of(cls, words: Words) -> "Chains":
        """Pack each text in ``words`` as a sequence. Very long texts are split, but context windows span the splits."""
        starts = run_starts(
            words.text, concat_ranges(0, words.per_text()) // _MAX_CHAIN_LENGTH
        )
        lengths = np.diff(starts, append=len(words.text))
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        word_indices = starts[
            longest_first[concat_ranges(0, batch_sizes)]
        ] + parent_indices(batch_sizes)

        padding = max(map(abs, CONTEXT_OFFSETS))
        padded_indices = np.arange(len(word_indices)) + padding * (words.text + 1)
        word_ids = np.full(
            len(word_indices) + padding * (words.text_count + 1), -1, np.int32
        )
        word_ids[padded_indices] = words.number
        bounds = lengths_to_offsets(batch_sizes).tolist()
        positions = padded_indices[word_indices]
        steps = [
            (slice(b, c), slice(a, a + c - b))
            for a, b, c in zip(bounds, bounds[1:], bounds[2:])
        ]
        return cls(
            word_indices,
            [word_ids[positions + offset] for offset in CONTEXT_OFFSETS],
            steps,
        )

    def best_labels(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding and return the labels in original word order. ``scores`` has one row per label."""
        path_scores = scores.copy()
        for curr, prev in self.steps:
            path_scores[:, curr] += (
                path_scores[:, None, prev] + transitions[:, :, None]
            ).max(axis=0)
        labels = path_scores.argmax(axis=0)
        for curr, prev in reversed(self.steps):
            labels[prev] = (path_scores[:, prev] + transitions[:, labels[curr]]).argmax(
                axis=0
            )
        unpacked_labels = np.empty_like(labels)
        unpacked_labels[self.word] = labels
        return unpacked_labels

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward and return the log partition function, label marginals and expected transitions."""
        max_scores = scores.max(axis=0)
        exp_scores = np.exp(scores - max_scores)
        exp_transitions = np.exp(transitions)
        normalizers = exp_scores.sum(axis=0)
        forward = exp_scores / normalizers
        for curr, prev in self.steps:
            unnormalized = exp_transitions.T @ forward[:, prev] * exp_scores[:, curr]
            normalizers[curr] = unnormalized.sum(axis=0)
            forward[:, curr] = unnormalized / normalizers[curr]
        backward = np.ones_like(forward)
        pair_sums = np.zeros_like(exp_transitions)
        for curr, prev in reversed(self.steps):
            message = exp_scores[:, curr] * backward[:, curr] / normalizers[curr]
            backward[:, prev] = exp_transitions @ message
            pair_sums += forward[:, prev] @ message.T
        return (
            np.log(normalizers).sum() + max_scores.sum(),
            forward * backward,
            pair_sums * exp_transitions,
        )


def _label_scores(
    emissions: np.ndarray, features: np.ndarray, chains: Chains
) -> np.ndarray:
    """Compute emission scores by summing weights once per distinct word, then looking them up per position."""
    offset_scores = (
        weights[features].sum(axis=0).take(ids, axis=0)
        for weights, ids in zip(emissions, chains.context)
    )
    return np.ascontiguousarray(sum(offset_scores).T)


def _feature_indices(hashes: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Map feature hashes to indices in ``vocab``, with two extra indices for unknown features and boundary padding."""
    positions = np.searchsorted(vocab, hashes)
    indices = np.where(
        np.append(vocab, np.uint64(0))[positions] == hashes, positions, len(vocab)
    )
    return np.column_stack([indices, np.full(len(hashes), len(vocab) + 1)])


@dataclass(frozen=True)
class ShapeCrf:
    """A CRF with emission weights per (context offset, feature, label) and transition weights per label pair."""

    cues: dict[str, int]
    known: np.ndarray
    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        words: Words,
        labels: np.ndarray,
        label_count: int,
        cues: dict[str, int],
        l2_penalty: float,
        max_iter: int,
    ) -> "ShapeCrf":
        """Fit the model by maximizing the L2-regularized log-likelihood of the per-word labels."""
        hashes = shape_features(words.distinct, cues)
        chains = Chains.of(words)
        vocab = np.unique(hashes)
        features = _feature_indices(hashes, vocab)
        emission_shape = len(CONTEXT_OFFSETS), len(vocab) + 2, label_count
        one_hot = np.eye(label_count)[:, labels[chains.word]]
        observed_transitions = sum(
            (one_hot[:, prev] @ one_hot[:, curr].T for curr, prev in chains.steps),
            np.zeros(1),
        )

        def unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return weights[label_count**2 :].reshape(emission_shape), weights[
                : label_count**2
            ].reshape(label_count, -1)

        def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            emissions, transitions = unpack_weights(weights)
            scores = _label_scores(emissions, features, chains)
            log_partition, marginals, expected_transitions = chains.expectations(
                scores, transitions
            )
            emission_grad, transition_grad = unpack_weights(
                gradient := l2_penalty * weights
            )
            transition_grad += expected_transitions - observed_transitions
            for grad, word_ids in zip(emission_grad, chains.context):
                for label, errors in enumerate(marginals - one_hot):
                    word_errors = np.roll(
                        np.bincount(word_ids + 1, errors, features.shape[1]), -1
                    )
                    grad[:, label] += np.bincount(
                        features.ravel(), np.tile(word_errors, len(features)), len(grad)
                    )
            true_score = (scores * one_hot).sum() + (
                transitions * observed_transitions
            ).sum()
            return (
                log_partition - true_score + l2_penalty * (weights @ weights) / 2,
                gradient,
            )

        fitted_weights = minimize(
            compute_loss_and_gradient,
            label_count**2 + int(np.prod(emission_shape)),
            max_iter,
        )
        return cls(cues, vocab, *unpack_weights(fitted_weights))

    def label(self, words: Words) -> np.ndarray:
        """Predict the most likely label sequence for each text in ``words``, returning one label per word."""
        chains = Chains.of(words)
        features = _feature_indices(
            shape_features(words.distinct, self.cues), self.known
        )
        return chains.best_labels(
            _label_scores(self.emissions, features, chains), self.transitions
        )
