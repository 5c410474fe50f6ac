"""Tests for language identification."""

import numpy as np
import pyarrow as pa
import pytest

from landloom.llm.jobs import document_languages
from landloom.llm.language import Landmarks, LanguageModel
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_prose,
    with_clashing_columns,
)

ALPHABETS = {"latin": "aeioustn", "greek": "αεηιοστν", "other": "aeioukzw"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_prose(seed, 40, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    return LanguageModel.fit(
        spark.createDataFrame(
            rows * 2 + [(None, "none"), ("1", "digits"), ("z", None)], LABELLED_SCHEMA
        )
    )


def test_kernel_counts_shared_ngrams_once():
    def extract_ngrams(text):
        data = (text or "").lower().encode()
        return {data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)}

    landmarks = ["Banana bread", "año 2000", "\x00\x00a"]
    texts = ["bandana banana", "Ñandú", *EDGE_CASE_TEXTS]
    text_ngrams, landmark_ngrams = (
        [*map(extract_ngrams, corpus)] for corpus in (texts, landmarks)
    )
    expected = [
        [len(a & b) / (len(a) * len(b) or 1) ** 0.5 for b in landmark_ngrams]
        for a in text_ngrams
    ]
    assert Landmarks.of(pa.array(landmarks)).kernel(pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


def test_predicts_language_of_unseen_texts(model, table):
    predictions = model.predict(
        table([random_prose(99, 30, letters) for letters in ALPHABETS.values()])
    ).collect()
    assert model.languages == sorted(ALPHABETS)
    assert [row.lang_pred for row in predictions] == list(ALPHABETS)


def test_long_text_is_not_truncated(model, table):
    assert (
        model.predict(
            table(["aa " * 400_000 + random_prose(7, 300, ALPHABETS["greek"])])
        )
        .first()
        .lang_pred
        == "greek"
    )


def test_texts_without_letters_are_undetermined(model, table):
    for row in model.predict(
        with_clashing_columns(table(EDGE_CASE_TEXTS * 2))
    ).collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1 and row.computed == "mine"


def test_predicts_undetermined_without_training_data(spark, table):
    untrained_model = LanguageModel.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert untrained_model.predict(table(["some words"])).first()[2:] == ("und", 0.0)
    assert untrained_model.predict(table([])).collect() == []


def test_accuracy_on_held_out_documents(spark, data_dir, sample):
    predictions = collect_by_id(document_languages(spark, data_dir))
    held_out_docs = [
        doc
        for doc in sample("documents")
        if predictions[doc["doc_id"]].held_out and doc["lang"] and doc["text"]
    ]
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]].lang_pred == doc["lang"]
                for doc in held_out_docs
            ]
        )
        > 0.95
    )
