"""Tests for the quality rules and the quality classifier."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.llm.fitting import Calibration, labelled_sample, sigmoid
from landloom.llm.jobs import document_quality
from landloom.llm.quality import QualityModel, text_counts
from landloom.llm.tables import held_out
from landloom.llm.words import Words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_prose,
    with_clashing_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab é#\n\n\r\x0b\x1c   ", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_text_counts_match_reference(texts):
    batch = pa.array(["before", *texts], pa.string())[1:]
    assert list(zip(*text_counts(batch, Words.of(batch)).values())) == [
        reference_counts(text) for text in texts
    ]


def test_classifier_rejects_low_quality_texts_that_pass_rules(spark, table):
    texts = [
        (
            random_prose(seed, 80).replace(" ", " | ")
            if seed % 4 == 0
            else random_prose(seed, 80)
        )
        for seed in range(120)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(80)] * 2 + [(None, 0), (90, None)],
        LABEL_SCHEMA,
    )
    predictions = collect_by_id(
        QualityModel.fit(table(texts), labels_df).judge(table(texts))
    )
    assert [predictions[i].kept for i in range(80, 120)] == [
        i % 4 > 0 for i in range(80, 120)
    ]
    assert not any(row.base_failed for row in predictions.values())


def test_falls_back_to_rules_without_labels(spark, table):
    half_repeated = (
        random_prose(1, 25) + " " + random_prose(1, 25) + " " + random_prose(2, 50)
    )
    texts = [
        random_prose(0, 50),
        half_repeated,
        random_prose(3, 200_000),
        random_prose(0, 49),
        half_repeated.rpartition(" ")[0],
        *EDGE_CASE_TEXTS,
    ]
    model = QualityModel.fit(table([]), spark.createDataFrame([], LABEL_SCHEMA))
    predictions = (
        model.judge(with_clashing_columns(table(texts))).drop("text").collect()
    )
    assert [row.kept for row in predictions] == [i < 3 for i in range(len(texts))]
    assert [row[-8:-3] for row in predictions] == [
        reference_counts(text) for text in texts
    ]
    assert (
        model.judge(table([None])).first().n_words == 0
        and model.judge(table([])).collect() == []
    )


def test_labelled_sample_is_bounded_with_duplicate_ids(spark, table):
    docs_df = table(
        [random_prose(seed, 3) for seed in range(60)], [0] * 30 + list(range(1, 31))
    )
    labels_df = spark.createDataFrame(
        [(i, int(i > 0)) for i in range(20)], LABEL_SCHEMA
    )
    sampled_df, prior = labelled_sample(docs_df, labels_df, "quality", per_class=5)
    assert (
        Counter(row.label for row in sampled_df.collect()) == {0: 5, 1: 5}
        and prior == 0.95
    )


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 1))
    labels = (rng.random(len(scores)) < sigmoid(3 * scores[:, 0] - 1)).astype(int)
    calibration = Calibration.fit(
        scores, labels, labels.mean(), usual=Calibration(np.ones(1), 0.0)
    )
    assert (
        abs(calibration.slopes[0] - 3) < 0.15 and abs(calibration.intercept + 1) < 0.1
    )


def test_accuracy_on_held_out_documents(spark, data_dir, sample):
    predictions = collect_by_id(
        document_quality(spark, data_dir).withColumn("held_out", held_out())
    )
    assert all(
        predictions[doc["doc_id"]][1:6] == reference_counts(doc["text"])
        for doc in sample("documents")
    )
    held_out_labels = [
        row
        for row in sample("labels")
        if predictions[row["doc_id"]].held_out and row["quality"] is not None
    ]
    assert (
        np.mean(
            [
                (predictions[row["doc_id"]].quality_score >= 0.5) == row["quality"]
                for row in held_out_labels
            ]
        )
        > 0.9
    )
