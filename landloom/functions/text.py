"""Expressions for free-text locations: parcel ID parsing, tokenization and string distance."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lower, pandas_udf, when
from pyspark.sql.types import DoubleType, StringType

# The text pattern clerks use to record a parcel ID, and the ID's length without hyphens.
PARCEL_PATTERN = r"Private Land - Parcel ID:\s*(.*?)\s*- Legal Description:"
PARCEL_ID_LENGTH = 9


def mentions_parcel(text: str) -> str:
    """Test whether the text matches ``PARCEL_PATTERN``, without validating the ID."""
    return f"({text} RLIKE r'{PARCEL_PATTERN}')"


def extract_raw_parcel_id(text: str) -> str:
    """Extract the raw parcel ID from the first ``PARCEL_PATTERN`` match; null if there is no match."""
    return f"CASE WHEN {mentions_parcel(text)} THEN regexp_extract({text}, r'{PARCEL_PATTERN}', 1) END"


def parse_parcel_number(clean_id: str) -> str:
    """Cast a parcel ID without hyphens to bigint; null unless it is exactly nine ASCII digits."""
    return rf"CASE WHEN {clean_id} RLIKE r'\A[0-9]{{{PARCEL_ID_LENGTH}}}\z' THEN try_cast({clean_id} AS bigint) END"


def guid_hex(guid: str) -> str:
    """Format a binary GUID as lowercase hex."""
    return f"lower(hex({guid}))"


def normalize_label(text: str) -> str:
    """Trim and lowercase a manually entered label."""
    return f"lower(trim({text}))"


def jaro(first: str, second: str) -> float:
    """Return the Jaro distance over code points, without the Winkler prefix bonus or rounding of transpositions.

    The result comes from a single division of integers, so equal fractions produce equal floats
    and threshold comparisons and ties are exact.
    """
    if first == second:
        return 0.0
    len1, len2 = len(first), len(second)
    window = max(0, max(len1, len2) // 2 - 1)
    matched_indices, next_start = [], {}
    for position, char in enumerate(first):
        match_idx = second.find(
            char, max(position - window, next_start.get(char, 0)), position + window + 1
        )
        next_start[char] = match_idx + 1 if match_idx >= 0 else position + window + 1
        if match_idx >= 0:
            matched_indices.append(match_idx)
    m = len(matched_indices)
    if m == 0:
        return 1.0
    half_transpositions = sum(
        second[i] != second[j] for i, j in zip(matched_indices, sorted(matched_indices))
    )
    return (len1 * len2 * (4 * m + half_transpositions) - 2 * m * m * (len1 + len2)) / (
        6 * len1 * len2 * m
    )


def _jaro_batch(first: pd.Series, second: pd.Series) -> pd.Series:
    return pd.Series(
        [None if a is None or b is None else jaro(a, b) for a, b in zip(first, second)],
        dtype="float64",
    )


def jaro_distance(first: str, second: str) -> Column:
    """Return the case-insensitive :func:`jaro` distance of two columns. Only unequal strings are sent to the UDF."""
    # Marked non-deterministic only to prevent re-evaluation when filtering on the distance.
    jaro_udf = pandas_udf(_jaro_batch, DoubleType()).asNondeterministic()
    a, b = lower(first), lower(second)
    return when(a == b, 0.0).otherwise(jaro_udf(when(a != b, a), when(a != b, b)))


def _normalize_nfc_batch(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: unicodedata.normalize("NFC", text), na_action="ignore"
    )


def normalize_nfc(text: str) -> Column:
    """Normalize a text column to Unicode NFC. Only non-ASCII strings are sent to the UDF."""
    non_ascii_text = expr(
        f"CASE WHEN octet_length({text}) > length({text}) THEN {text} END"
    )
    return coalesce(
        pandas_udf(_normalize_nfc_batch, StringType())(non_ascii_text), text
    )


def words(text: str) -> str:
    """Tokenize text into lowercase sequences of Unicode letters and decimal digits."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{Nd}}]+', 0)"
