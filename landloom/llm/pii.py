"""Detect and mask personally identifiable information (PII).

Regex patterns with validators detect PII that has a fixed format: e-mail and IP addresses, card numbers and
international phone numbers. A conditional random field (CRF) also detects PII that can only be recognized from
word shape and context, such as a name after a title.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from landloom.llm.batches import make_batch_udf, lengths_to_offsets, run_starts
from landloom.llm.crf import SURROUNDING_PUNCTUATION, ShapeCrf
from landloom.llm.pii_examples import CUE_WORDS
from landloom.llm.words import WORD_PATTERN, Words

_BATCH_BYTES = 1 << 21
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Span:
    """A span of PII in a text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


@dataclass(frozen=True)
class Pattern:
    """A detection rule that selects the leftmost non-overlapping matches of the regex ``form`` that pass ``check``.

    Attributes:
        hint: A short prefilter regex that every valid match contains; texts without it are skipped.
        guard: A regex prefix that stops the search from restarting inside a run where it has already failed,
            which would take quadratic time. It does not affect the matches.
    """

    form: str
    hint: str
    check: Callable[[str], bool] = bool
    guard: str = ""


PATTERNS = {
    "email": Pattern(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "@",
        guard=r"(?:\G|(?<![A-Za-z0-9._%+-]))",
    ),
    "ip": Pattern(
        r"[0-9]+(?:\.[0-9]+){3}", r"\.[0-9]+\.[0-9]", _is_ip_address, guard="(?<![0-9])"
    ),
    "card": Pattern(r"[0-9](?:[\x20-]?[0-9])+", r"[0-9][\x20-]?[0-9]", _is_card_number),
    "phone": Pattern(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    for kind, pattern in PATTERNS.items():
        find_matches = regex.compile(pattern.guard + pattern.form).finditer
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.hint)
        ).to_pylist():
            matches = find_matches(texts[row].as_py())
            yield from (
                (row, Span(kind, *match.span(), True))
                for match in matches
                if pattern.check(match[0])
            )


@dataclass(frozen=True)
class _Lines:
    """Texts split into lines (the tagger's sequences), each with its source ``row`` and ``start`` offset in it."""

    texts: pa.Array
    row: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        lines_by_row = pc.split_pattern(texts.fill_null(""), "\n")
        lines = lines_by_row.flatten()
        row_indices = pc.list_parent_indices(lines_by_row).to_numpy()
        offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
        return cls(
            lines,
            row_indices,
            offsets[:-1] - offsets[run_starts(row_indices)][row_indices],
        )

    def words(self, line: int) -> list:
        return list(regex.finditer(WORD_PATTERN, self.texts[line].as_py()))


def _word_labels(
    lines: _Lines, spans_by_row: list[list], kinds: list[str]
) -> Iterator[int]:
    """Yield each word's label: the 1-based index in ``kinds`` of its first overlapping span's kind, or 0 if none."""
    for line, (row, offset) in enumerate(zip(lines.row, lines.start)):
        for word in lines.words(line):
            start, end = offset + word.start(), offset + word.end()
            overlapping = (
                span
                for span in spans_by_row[row]
                if span.start < end and start < span.end
            )
            yield next((kinds.index(span.kind) + 1 for span in overlapping), 0)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


@dataclass(frozen=True)
class PiiTagger:
    """A PII tagger combining regex patterns with a CRF. Label 0 is non-PII; the other labels map to ``kinds``."""

    kinds: list[str]
    field: ShapeCrf

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        cue_words: Mapping[str, Sequence[str]] = CUE_WORDS,
        max_rows: int = 5000,
        l2_penalty: float = 0.1,
        max_iter: int = 60,
    ) -> "PiiTagger":
        """Train the CRF on a DataFrame with the schema returned by ``generate_examples``.

        Without labelled spans, only the regex patterns detect anything.

        Args:
            cue_words: Groups of lowercase words that the CRF can distinguish from other words of the same shape.
            max_rows: Maximum number of training rows.
        """
        rows = (
            labelled_df.where("text IS NOT NULL")
            .orderBy(xxhash64("text"))
            .limit(max_rows)
            .collect()
        )
        kinds = sorted({span.kind for row in rows for span in row.spans or []})
        lines = _Lines.of(pa.array([row.text for row in rows], pa.string()))
        labels = np.fromiter(
            _word_labels(lines, [row.spans or [] for row in rows], kinds), int
        )
        cues = {
            word: group
            for group, words in enumerate(cue_words.values())
            for word in words
        }
        return cls(
            kinds,
            ShapeCrf.fit(
                Words.of(lines.texts),
                labels,
                len(kinds) + 1,
                cues,
                l2_penalty,
                max_iter,
            ),
        )

    def _tagged_spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield ``(row, span)`` for each run of words with the same PII label, minus surrounding punctuation."""
        lines = _Lines.of(texts)
        words = Words.of(lines.texts)
        labels = self.field.label(words)
        line_starts = lengths_to_offsets(words.per_text())
        offsets = np.append(run_starts(labels, words.text), len(labels))
        cached_line, matches = -1, []
        for run in np.flatnonzero(labels[offsets[:-1]]):
            line = words.text[offsets[run]]
            if line != cached_line:
                cached_line, matches = line, lines.words(line)
            first = matches[offsets[run] - line_starts[line]]
            last = matches[offsets[run + 1] - 1 - line_starts[line]]
            span_text = first.string[first.start() : last.end()]
            start = (
                int(lines.start[line])
                + last.end()
                - len(span_text.lstrip(SURROUNDING_PUNCTUATION))
            )
            if length := len(span_text.strip(SURROUNDING_PUNCTUATION)):
                yield lines.row[line], Span(
                    self.kinds[labels[offsets[run]] - 1], start, start + length, False
                )

    def _spans_by_row(self, texts: pa.Array) -> list[list[Span]]:
        candidates = sorted(
            [*_find_pattern_spans(texts), *self._tagged_spans(texts)],
            key=lambda x: (x[0], x[1].start),
        )
        spans_by_row = [[] for _ in range(len(texts))]
        max_pattern_end = [0] * len(texts)
        for row, span in candidates:
            if span.by_pattern:
                max_pattern_end[row] = max(max_pattern_end[row], span.end)
            if span.by_pattern or span.end > max_pattern_end[row]:
                spans_by_row[row].append(span)
        return spans_by_row

    def spans(self, text: Column | str) -> Column:
        """Return all PII spans in the full text as structs of ``kind``, ``start``, ``end`` and ``by_pattern``.

        Spans are sorted by start offset, then in ``PATTERNS`` order. Spans of different kinds may overlap, but a
        CRF span is dropped if a regex span contains it. A null or empty text has no spans.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                [[*map(vars, spans)] for spans in self._spans_by_row(texts)],
                pa.list_(_SPAN_TYPE),
            )

        return_type = (
            "array<struct<kind string, start int, end int, by_pattern boolean>>"
        )
        return make_batch_udf(find_spans, return_type, _BATCH_BYTES)(text)

    def masked(self, text: Column | str) -> Column:
        """Replace each span or group of overlapping spans with a placeholder like ``<EMAIL>``, preserving nulls."""

        def mask_spans(texts: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), self._spans_by_row(texts))
            return pa.array(
                [_mask_spans(text, spans) if spans else text for text, spans in pairs],
                pa.string(),
            )

        return make_batch_udf(mask_spans, "string", _BATCH_BYTES)(text)
