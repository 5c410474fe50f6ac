"""Synthetic text data and shared test helpers."""

import random
import re

from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "a",
    "\x00",
    "12 345",
    "é ß  😀 漢字\x1c\x85",
    "x" * 5000,
]
INTERNAL_COLUMN_NAMES = [
    "key",
    "spans",
    "linked",
    "computed",
    "mix",
    "copy",
    "source_plan",
    "size",
    "score",
    "_key0",
    "a.b",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_prose(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate space-separated random words of three to eight letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES))


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}
