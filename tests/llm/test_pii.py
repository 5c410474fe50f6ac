"""Tests for PII detection and masking. All names, numbers, addresses and passwords are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from landloom.llm.crf import Chains
from landloom.llm.jobs import personal_data
from landloom.llm.pii import PiiTagger
from landloom.llm.pii_examples import generate_examples
from landloom.llm.words import Words
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, random_prose


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            int("0246813579"[int(digit)] if i % 2 else digit)
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = []
    for kind, (pattern, is_valid) in REFERENCE_RULES.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return PiiTagger.fit(generate_examples(spark))


def test_viterbi_and_forward_backward_match_brute_force():
    words = Words.of(pa.array(["a b", "", "a b c d e", "a", "a b c"]))
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(3, 11))
    transitions = rng.normal(size=(3, 3))
    chains = Chains.of(words)
    expected_labels, log_partition = [], 0
    for text_idx in (0, 2, 3, 4):
        positions = np.flatnonzero(words.text == text_idx)
        paths = itertools.product(range(3), repeat=len(positions))
        path_scores = {
            path: emissions[path, positions].sum()
            + transitions[path[:-1], path[1:]].sum()
            for path in paths
        }
        expected_labels += max(path_scores, key=path_scores.get)
        log_partition += np.logaddexp.reduce(list(path_scores.values()))
    assert (
        chains.best_labels(emissions[:, chains.word], transitions).tolist()
        == expected_labels
    )
    assert chains.expectations(emissions[:, chains.word], transitions)[
        0
    ] == pytest.approx(log_partition)


def test_pattern_spans_match_reference(tagger, table):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "256",
        "007",
        "é😀",
        "٣",
        "\n",
        "b@c.d",
        "1.2.3",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 555-0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    for text, spans in table(texts).select("text", tagger.spans("text")).collect():
        assert [span[:3] for span in spans if span.by_pattern] == reference_spans(text)


def test_unseen_sentences_are_tagged(spark, tagger):
    rows = (
        generate_examples(spark, 500, seed=1)
        .withColumn("found", tagger.spans("text"))
        .collect()
    )
    expected = {
        (row.text, *span)
        for row in rows
        for span in [(s.kind, s.start, s.end) for s in row.spans]
    }
    actual = {
        (row.text, *span[:3])
        for row in rows
        for span in row.found
        if not span.by_pattern
    }
    assert len(expected & actual) > 0.9 * max(len(expected), len(actual))


def test_masking_replaces_only_pii(tagger, table):
    expected = {
        "😀 first\nAsk Dr. Élodie Brandt, or mail e.b@example.org.": "😀 first\nAsk Dr. <NAME>, or mail <EMAIL>.",
        "They live at 221 Maple Street and use 10.0.0.1": "They live at <ADDRESS> and use <IP>",
        "dial +1 (555) 555-0100 or (555) 555-0199 today": "dial <PHONE> or <LOCAL_PHONE> today",
        "with password=9f8e7d6c5b4a39281706 for 000-12-3456": "with <SECRET> for <ID_NUMBER>",
        "to 1.2.3.4@example.org": "to <EMAIL>",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "On 2024-05-17 New York had 1,200 visitors. The road is long.",
    ]
    non_pii_texts += ["a" * 300_000 + " @", random_prose(0, 30_000)]
    expected[f"{random_prose(0, 4095)} Mrs. Brandt"] = (
        f"{random_prose(0, 4095)} Mrs. <NAME>"
    )
    expected |= {
        text: text
        for text in [
            *non_pii_texts,
            "A Heading In Capitals " * 50,
            "9" * 300_000 + " 0.0.0." + "9" * 5000,
        ]
    }
    assert (
        dict(table(list(expected)).select("text", tagger.masked("text")).collect())
        == expected
    )


def test_falls_back_to_patterns_without_training_data(spark, table):
    untrained_tagger = PiiTagger.fit(generate_examples(spark, 20).limit(0))
    assert (
        table(["Dr. Brandt a@b.c"]).select(untrained_tagger.masked("text")).first()[0]
        == "Dr. Brandt <EMAIL>"
    )
    assert table([None]).select(untrained_tagger.spans("text")).first()[0] == []
    assert table([]).select(untrained_tagger.spans("text")).collect() == []


def test_sample_spans_match_reference(spark, data_dir, sample):
    actual = collect_by_id(personal_data(spark, data_dir))
    for doc in sample("documents"):
        row, spans = actual[doc["doc_id"]], reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans == "" or re.search(r"\d", doc["text"])
