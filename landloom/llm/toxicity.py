"""Toxicity scoring with k-nearest neighbours (k-NN) over labelled examples, using TF-IDF cosine similarity.

An insult is a word or two in an otherwise ordinary text, so over the full vocabulary the nearest examples
merely share its topic. Features are therefore limited to terms that toxic examples use significantly more than
clean ones (Yang and Pedersen, "A comparative study on feature selection in text categorization", 1997).
An extra word count feature distinguishes an isolated match in a long text from a text full of matches.

Strict feature selection misses rare insults, while lenient selection dilutes clear ones with noise. Neighbours
are therefore retrieved at several significance thresholds, and calibration learns how to weight the votes of each.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, expr

from landloom.llm.batches import (
    make_batch_udf,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    run_starts,
    slice_batches,
    to_struct_array,
    with_struct_fields,
)
from landloom.llm.block_max import BlockMaxIndex, SparseRows
from landloom.llm.fitting import Calibration, labelled_sample
from landloom.llm.words import Words

STEM_LENGTHS = (4, 5, 7)

_FOLDS = 5
_MIN_RATE_RATIO = 4
_WORD_COUNT_WEIGHT = 2.0
_MIN_DISTANCE = 0.02
_SIGNIFICANCE_LEVELS = (24.0, 12.0, 6.0)
# Fallback threshold for when there are too few examples to reach any of the levels above.
_MIN_SIGNIFICANCE = 2.5
_CALIBRATION_ROWS = 4000
_BATCH_BYTES = 1 << 22
_RESULT_SCHEMA = "score double, evidence array<struct<example_hash long, toxic int, similarity double>>, terms array<string>"


def _tokenize(texts: pa.Array) -> Words:
    """Lowercase the texts and split them into words on whitespace and ASCII punctuation."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    cleaned = np.array(
        [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)],
        np.uint8,
    ).take(data)
    return Words.of(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(cleaned)
        )
    )


def _term_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their prefix stems. Stems end in a hyphen and match inflections and compounds."""
    words, lengths = words.cast(pa.string()), pc.utf8_length(words).to_numpy()
    stems = [
        pc.if_else(lengths >= n, pc.utf8_slice_codeunits(words, 0, n), None)
        for n in STEM_LENGTHS
    ]
    return [words, *(pc.binary_join_element_wise(stem, "-", "") for stem in stems)]


def _build_count_matrix(words: Words, term_ids: np.ndarray) -> SparseRows:
    """Build a document-term count matrix, given one row of term IDs (or -1) per form of the distinct words."""
    has_term = (term_ids >= 0).any(axis=0)[words.number]
    token_term_ids = term_ids[:, words.number[has_term]]
    pairs = np.sort((words.text[has_term] << 32 | token_term_ids)[token_term_ids >= 0])
    starts = run_starts(pairs)
    lengths = np.bincount(pairs[starts] >> 32, minlength=words.text_count)
    return SparseRows(
        lengths_to_offsets(lengths),
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Count the vocabulary terms in each full text, and append its total word count as an extra term."""
    words = _tokenize(texts)
    term_ids = [
        pc.index_in(form, vocabulary).fill_null(-1)
        for form in _term_forms(words.distinct)
    ]
    counts = _build_count_matrix(words, np.array(term_ids))
    ends = counts.offsets[1:]
    return SparseRows(
        counts.offsets + np.arange(len(texts) + 1),
        np.insert(counts.term, ends, len(vocabulary)),
        np.insert(counts.weight, ends, words.per_text()),
    )


def tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with logarithmic term frequency.

    Terms whose ``idf`` is 0 are dropped. A text left with only its word count gets an empty vector.
    """
    mask = idf[counts.term] > 0
    mask &= np.bincount(counts.row, mask)[counts.row] > 1
    row, term = counts.row[mask], counts.term[mask]
    weight = (1 + np.log(counts.weight[mask])) * idf[term]
    lengths = np.bincount(row, minlength=len(counts))
    return SparseRows(
        lengths_to_offsets(lengths),
        term,
        weight / np.sqrt(np.bincount(row, weight**2))[row],
    )


def _count_examples_by_term(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the examples that contain each term, per (label, fold) group."""
    for batch in batches:
        groups = batch["group"].to_numpy()
        for texts in slice_batches([batch["text"]], _BATCH_BYTES // 2):
            words = _tokenize(texts)
            terms = pa.concat_arrays(_term_forms(words.distinct)).dictionary_encode()
            counts = _build_count_matrix(
                words,
                terms.indices.fill_null(-1)
                .to_numpy()
                .reshape(len(STEM_LENGTHS) + 1, -1),
            )
            num_terms = len(terms.dictionary)
            doc_freqs = np.bincount(
                groups[counts.row] * num_terms + counts.term,
                minlength=2 * _FOLDS * num_terms,
            )
            columns = {
                f"n{group}": column
                for group, column in enumerate(np.split(doc_freqs, 2 * _FOLDS))
            }
            yield pa.record_batch({"term": terms.dictionary, **columns})
            groups = groups[len(texts) :]


def _significance_sql(group_sizes: dict[int, int], holdout_fold: int) -> str:
    """Build SQL for the G-test statistic of a term against the label, excluding ``holdout_fold``.

    The expression is 0 unless the term is far more frequent in toxic texts than in clean ones.
    """
    clean, toxic = (
        [label * _FOLDS + fold for fold in range(_FOLDS) if fold != holdout_fold]
        for label in (0, 1)
    )
    clean_hits, toxic_hits = (
        f"({' + '.join(f'n{group}' for group in groups)})" for groups in (clean, toxic)
    )
    clean_total, toxic_total = (
        sum(group_sizes.get(group, 0) for group in groups) for groups in (clean, toxic)
    )

    def log_likelihood(hits: str, trials: int) -> str:
        return " + ".join(
            f"({n}) * ln(greatest({n}, 1) / {max(trials, 1)})"
            for n in (hits, f"{trials} - ({hits})")
        )

    per_class_ll = f"{log_likelihood(clean_hits, clean_total)} + {log_likelihood(toxic_hits, toxic_total)}"
    pooled_ll = log_likelihood(
        f"{clean_hits} + {toxic_hits}", clean_total + toxic_total
    )
    exceeds_min_ratio = f"{toxic_hits} * {clean_total} > {_MIN_RATE_RATIO} * {clean_hits} * {toxic_total}"
    return f"if({exceeds_min_ratio}, 2 * ({per_class_ll} - ({pooled_ll})), 0D)"


def _select_candidate_terms(
    sample: DataFrame, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the top terms and their G statistics: one column per held-out fold, then one for the full sample."""
    group_sizes = dict(sample.groupBy("group").count().collect())
    count_cols = [f"n{group}" for group in range(2 * _FOLDS)]
    rows = (
        sample.select("text", "group")
        .mapInArrow(
            _count_examples_by_term,
            ", ".join(["term string", *(f"{name} long" for name in count_cols)]),
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "term",
            array(
                [
                    expr(_significance_sql(group_sizes, fold))
                    for fold in range(_FOLDS + 1)
                ]
            ).alias("g"),
        )
        .where(array_max("g") >= _MIN_SIGNIFICANCE)
        .orderBy(array_max("g").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return pa.array([row.term for row in rows], pa.string()), np.reshape(
        [row.g for row in rows], (-1, _FOLDS + 1)
    )


def _usable_levels(significance: np.ndarray, max_terms: int) -> list[float]:
    """Return the significance thresholds that at least one term reaches, or a single fallback threshold.

    If the list was capped at ``max_terms``, a threshold below its weakest term would leak data between folds.
    """
    floor = significance.max(axis=1).min() if len(significance) == max_terms else 0
    levels = [
        level
        for level in _SIGNIFICANCE_LEVELS
        if level > floor and (significance[:, -1] >= level).any()
    ]
    return levels or [max(floor, _MIN_SIGNIFICANCE)]


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each term over the whole corpus, and append the word count weight."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slice_batches(
            (batch.column(0) for batch in batches), _BATCH_BYTES
        ):
            total += np.bincount(
                term_counts(batch, vocabulary).term, minlength=len(total)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(total), "texts": total[total > 0]}
        )

    doc_freqs = np.ones(len(vocabulary) + 1)
    for term, count in (
        texts.mapInArrow(count_doc_freqs, "term long, texts long")
        .groupBy("term")
        .sum("texts")
        .collect()
    ):
        doc_freqs[term] += count
    return np.append(1 + np.log(doc_freqs[-1] / doc_freqs[:-1]), _WORD_COUNT_WEIGHT)


def _collect_examples(
    sample: DataFrame, vocabulary: pa.Array
) -> tuple[pa.Table, SparseRows]:
    """Collect each example's ``draw``, ``label`` and term counts to the driver. The texts stay on the executors."""

    def count_terms(texts: pa.Array) -> pa.ListArray:
        counts = term_counts(texts, vocabulary)
        return to_list_array(
            to_struct_array(term=counts.term, count=counts.weight),
            np.diff(counts.offsets),
        )

    counts_col = make_batch_udf(
        count_terms, "array<struct<term long, count long>>", _BATCH_BYTES
    )("text")
    examples = (
        sample.select("draw", "label", counts_col.alias("entries"))
        .toArrow()
        .sort_by("draw")
    )
    entries = examples["entries"].combine_chunks()
    term, count = (field.to_numpy() for field in entries.flatten().flatten())
    return examples, SparseRows(
        lengths_to_offsets(entries.value_lengths().to_numpy()), term, count
    )


def _knn_votes(labels: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Return the clean and toxic vote shares, in [0, 1), weighting each neighbour by inverse cosine distance."""
    weights = (similarity > 0) / (1 - similarity + _MIN_DISTANCE)
    votes = np.column_stack(
        [(weights * (labels == label)).sum(axis=1) for label in (0, 1)]
    )
    return votes / (votes.sum(axis=1, keepdims=True) + 0.5)


def _out_of_fold_votes(
    counts: SparseRows, labels: np.ndarray, folds: np.ndarray, idf: np.ndarray, k: int
) -> np.ndarray:
    """Compute out-of-fold votes for the first ``_CALIBRATION_ROWS`` examples.

    Both the neighbours and the selected terms come from the other folds. ``idf`` has one column per fold.
    """
    votes = np.zeros((min(len(labels), _CALIBRATION_ROWS), 2))
    for fold in range(_FOLDS):
        vectors = tfidf_vectors(counts, idf[:, fold])
        train_idx = np.flatnonzero(folds != fold)
        test_idx = np.flatnonzero(folds[: len(votes)] == fold)
        rows, similarity = BlockMaxIndex.of(vectors.take(train_idx), len(idf)).nearest(
            vectors.take(test_idx), k
        )
        votes[test_idx] = _knn_votes(np.append(labels[train_idx], -1)[rows], similarity)
    return votes


@dataclass(frozen=True)
class ToxicityModel:
    """k-NN indexes of labelled examples, with a calibration that maps their votes to a probability.

    Attributes:
        idf: One row per index, strictest threshold first, with 0 for the terms that the index excludes.
    """

    vocabulary: pa.Array
    idf: np.ndarray
    indexes: list[BlockMaxIndex]
    example_hashes: np.ndarray
    labels: np.ndarray
    k: int
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        id_column: str = "doc_id",
        text: str = "text",
        per_class: int = 5000,
        max_terms: int = 4096,
        k: int = 9,
    ) -> "ToxicityModel":
        """Fit the model on the documents that ``labels`` marks as toxic (1) or clean (0).

        Document frequencies are computed over all of ``docs``. Votes are calibrated by cross-validation,
        which also covers feature selection. Without examples of both classes, no text has a neighbour.

        Args:
            per_class: Maximum number of examples to index per class.
            max_terms: Maximum vocabulary size.
            k: Number of neighbours that vote.
        """
        sample, prior = labelled_sample(docs, labels, label, per_class, id_column, text)
        grouped = sample.withColumn(
            "group", expr(f"label * {_FOLDS} + pmod(draw, {_FOLDS})")
        )
        vocabulary, significance = _select_candidate_terms(grouped, max_terms)
        idf = _compute_idf(docs.select(text), vocabulary)
        examples, counts = _collect_examples(sample, vocabulary)
        hashes = examples["draw"].to_numpy()
        targets = examples["label"].to_numpy()

        levels = _usable_levels(significance, max_terms)
        fold_idf = np.array(
            [
                idf[:, None] * np.vstack([significance >= level, np.ones(_FOLDS + 1)])
                for level in levels
            ]
        )
        votes = np.hstack(
            [
                _out_of_fold_votes(counts, targets, hashes % _FOLDS, weights, k)
                for weights in fold_idf
            ]
        )
        default_calibration = Calibration(
            np.tile([-2.0, 8.0], len(levels)) / len(levels), -3.0
        )
        calibration = Calibration.fit(
            votes, targets[: len(votes)], prior, default_calibration
        )
        indexes = [
            BlockMaxIndex.of(tfidf_vectors(counts, weights), len(weights))
            for weights in fold_idf[:, :, -1]
        ]
        return cls(
            vocabulary, fold_idf[:, :, -1], indexes, hashes, targets, k, calibration
        )

    def _score_batch(self, texts: pa.Array) -> pa.StructArray:
        counts = term_counts(texts, self.vocabulary)
        labels = np.append(self.labels, -1)
        hits = [
            index.nearest(tfidf_vectors(counts, idf), self.k)
            for index, idf in zip(self.indexes, self.idf)
        ]
        votes = np.hstack(
            [_knn_votes(labels[rows], similarity) for rows, similarity in hits]
        )

        strictest_level = np.argmax([rows[:, 0] >= 0 for rows, _ in hits], axis=0)
        rows, similarity = (
            np.array(by_index)[strictest_level, np.arange(len(texts))]
            for by_index in zip(*hits)
        )
        neighbours = rows[rows >= 0]
        evidence = to_struct_array(
            example_hash=self.example_hashes[neighbours],
            toxic=self.labels[neighbours],
            similarity=similarity[rows >= 0],
        )
        term_mask = (self.idf[strictest_level[counts.row], counts.term] > 0) & (
            counts.term < len(self.vocabulary)
        )
        terms = self.vocabulary.take(counts.term[term_mask])
        return to_struct_array(
            score=self.calibration.probability(votes),
            evidence=to_list_array(evidence, (rows >= 0).sum(axis=1)),
            terms=to_list_array(
                terms, np.bincount(counts.row[term_mask], minlength=len(texts))
            ),
        )

    def verdict(self, text: Column | str) -> Column:
        """Return a struct column with the fields described in ``score``. The result depends only on the text."""
        return make_batch_udf(self._score_batch, _RESULT_SCHEMA, _BATCH_BYTES)(text)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Score each full text without a shuffle, adding or replacing these columns:

        - ``score``: the probability that the text is toxic.
        - ``evidence``: the nearest examples, most similar first, with ties broken by lowest hash. Each has the
          ``xxhash64`` of its text as ``example_hash``, its label as ``toxic``, and its cosine ``similarity``.
        - ``terms``: the terms of the text that were used to retrieve those examples.

        The last two come from the strictest threshold that yields a neighbour. A text with no selected terms,
        including a null or empty one, has no evidence and gets the score calibrated for such examples.
        """
        return with_struct_fields(docs, self.verdict(text))

    def keep_clean(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter ``docs`` to the rows that score below ``threshold``, leaving their columns unchanged."""
        return docs.where(self.verdict(text)["score"] < threshold)
