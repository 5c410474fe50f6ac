"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of one text. The suffix array of the whole corpus would not fit
in one task, so the suffixes are partitioned such that equal windows are co-located:

1. Each window is keyed by its *anchor* (minimizer), its fixed-length substring with the lowest hash.
   Adjacent windows usually share an anchor and are shuffled together as one *piece*.
2. An anchor that occurs once cannot be in a duplicate window, so its piece is never extracted from the text.
3. The remaining pieces are shuffled by anchor. Each task sorts their suffixes one block at a time. A window
   is a duplicate if its common prefix with an adjacent suffix in sort order covers the whole window.
4. A skewed anchor is salted across several blocks. Their distinct windows are re-keyed by longer, more selective
   anchors for the next iteration. At worst the anchor is the whole window, and a block emits one piece.

Hashes are only used for partitioning. Window equality is decided by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    inline,
    isnotnull,
    lit,
    md5,
    octet_length,
    pmod,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from landloom.llm.batches import (
    make_batch_udf,
    flatten_bytes,
    extract_byte_ranges,
    to_list_array,
    factorize,
    parent_indices,
    concat_ranges,
    run_starts,
    chunk_by_size,
    to_struct_array,
    unique_column_name,
)
from landloom.llm.staging import stage_to_parquet
from landloom.llm.suffix_array import common_prefix_lengths, sort_suffixes
from landloom.llm.words import GOLDEN_GAMMA, mix64

_PIECE_WINDOWS = 1 << 10
_BLOCK_BYTES = 1 << 19
_SCAN_BYTES = 1 << 16
# Each iteration divides the gap between window and anchor length by this, splitting a piece about as many ways.
_NARROWING_FACTOR = 6

# A row represents consecutive windows of text ``key`` from ``start``. ``piece`` is set while they are unresolved.
_COMPARISON_SCHEMA = (
    "key binary, start int, windows int, anchor long, occurrences int, piece binary"
)
_RESOLVED_FIELD_TYPES = {
    "anchor": pa.int64(),
    "occurrences": pa.int32(),
    "piece": pa.binary(),
}


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the offsets at which to combine two overlapping ranges until they cover ``length`` positions."""
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive windows that share an anchor. ``occurrences`` counts how often it occurs in the run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
    ) -> "Runs":
        """Group the windows of each text into runs, so that every window belongs to exactly one."""
        hashes = mix64(np.arange(256)).take(data)
        for step in _doubling_steps(anchor_bytes):
            left_hashes = hashes[:-step]
            hashes = (left_hashes ^ left_hashes >> 29) * GOLDEN_GAMMA + hashes[step:]
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(window - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        starts = np.union1d(run_starts(minimizers), offsets[:-1][stops > offsets[:-1]])
        text = np.searchsorted(offsets, starts, side="right") - 1
        text, starts = text[in_bounds := starts < stops[text]], starts[in_bounds]
        ends = np.minimum(np.append(starts[1:], len(data)), stops[text])
        anchor = hashes[minimizers[starts] & 0xFFFFFFFF].view(np.int64)

        # In periodic text the same anchor recurs every period. Merge such runs, up to a bounded length.
        merged = run_starts(text, anchor, (starts - offsets[text]) // _PIECE_WINDOWS)
        occurrences = np.diff(merged, append=len(starts))
        windows = ends[merged + occurrences - 1] - starts[merged]
        start = starts[merged] - offsets[text[merged]]
        return cls(
            text[merged],
            *(a.astype(np.int32) for a in (start, windows)),
            anchor[merged],
            np.int32(occurrences),
        )


def _compute_anchors(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return one row per run of each text, without the run's bytes."""

    def compute_runs(batch: pa.Array) -> pa.ListArray:
        fields = vars(Runs.of(*flatten_bytes(batch), window, anchor_bytes)).copy()
        lengths = np.bincount(fields.pop("text"), minlength=len(batch))
        return to_list_array(to_struct_array(**fields), lengths)

    return_type = "array<struct<start int, windows int, anchor long, occurrences int>>"
    return texts.select(
        "key", inline(make_batch_udf(compute_runs, return_type, _SCAN_BYTES)("data"))
    )


def _with_partition_counts(runs: DataFrame, group_pieces: int) -> DataFrame:
    """Drop runs whose anchor occurs only once, and add ``parts``, the number of salt buckets for each anchor."""
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("total"),
            ceil(count("*") / group_pieces).cast("int").alias("parts"),
        )
        .where("total > 1")
        .drop("total")
    )
    return runs.join(
        stage_to_parquet(shared_anchors, "shared-anchors").hint("shuffle_hash"),
        "anchor",
    ).drop("occurrences")


def _extract_run_bytes(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Add the bytes of each run. A text is shuffled once, however many runs it has."""
    runs_by_text = runs.groupBy("key").agg(
        collect_set(struct("start", "windows", "anchor", "parts")).alias("runs")
    )
    piece_sql = f"substring(data, r.start + 1, r.windows + {window - 1}) AS piece"
    return texts.join(
        stage_to_parquet(runs_by_text, "candidate-runs").hint("shuffle_hash"), "key"
    ).selectExpr(
        "key",
        f"inline(transform(runs, r -> struct(r.start, r.windows, r.anchor, r.parts, {piece_sql})))",
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by anchor into blocks. Only salted anchors may be split across blocks."""
    carryover = []
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["piece"]).to_numpy(), _BLOCK_BYTES
        ):
            block = pa.concat_batches([*carryover, batch[chunk]])
            last_is_salted = block["parts"][-1].as_py() > 1
            split_idx = (
                len(block)
                if last_is_salted
                else run_starts(block["anchor"].to_numpy())[-1]
            )
            carryover = [block[split_idx:]]
            yield block[:split_idx]
    yield from carryover


def _find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of True values in ``mask``, split at piece boundaries."""
    bounds = np.union1d(run_starts(mask), offsets)
    return bounds[:-1][mask[bounds[:-1]]], np.diff(bounds)[mask[bounds[:-1]]]


@dataclass(frozen=True)
class _SortedBlock:
    """The concatenated distinct pieces of a block, with per-window duplicate masks derived from their suffix array.

    Attributes:
        numbers: For each row of the block, the index of its distinct piece.
        first_of_its_kind: A mask that selects exactly one window from each group of equal windows.
    """

    rows: pa.RecordBatch
    numbers: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    repeated: np.ndarray
    first_of_its_kind: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, window: int) -> "_SortedBlock":
        piece_ids, distinct_pieces = factorize(rows["piece"])
        data, offsets = flatten_bytes(distinct_pieces)
        start_mask = np.zeros(len(data), dtype=bool)
        start_mask[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True

        suffixes = sort_suffixes(data, window, start_mask)
        matches_next = common_prefix_lengths(data, suffixes, window) == window
        repeated = start_mask & np.repeat(np.bincount(piece_ids) > 1, np.diff(offsets))
        repeated[suffixes[:-1][matches_next]] = repeated[suffixes[1:][matches_next]] = (
            True
        )
        start_mask[suffixes[1:][matches_next]] = False
        return cls(rows, piece_ids, data, offsets, repeated, start_mask)

    def repeats(self) -> pa.RecordBatch:
        """Return the ranges of windows that occur more than once in the block."""
        starts, lengths = _find_marked_runs(self.repeated, self.offsets)
        run_offsets = np.searchsorted(starts, self.offsets)
        counts = np.diff(run_offsets)[self.numbers]
        row = parent_indices(counts)
        run = concat_ranges(run_offsets[self.numbers], counts)
        start = (
            self.rows["start"].to_numpy()[row]
            + starts[run]
            - self.offsets[self.numbers[row]]
        )
        columns = {
            "key": self.rows["key"].take(row),
            "start": np.int32(start),
            "windows": np.int32(lengths[run]),
        }
        return pa.record_batch(
            columns
            | {
                name: pa.nulls(len(row), dtype)
                for name, dtype in _RESOLVED_FIELD_TYPES.items()
            }
        )

    def refiled(self, window: int, anchor_bytes: int) -> pa.RecordBatch:
        """Return the distinct windows that may have duplicates in other blocks, as pieces keyed by longer anchors."""
        source_rows = self.rows.drop_columns("piece").take(
            np.unique(self.numbers, return_index=True)[1]
        )
        is_salted = np.repeat(
            source_rows["parts"].to_numpy() > 1, np.diff(self.offsets)
        )
        starts, lengths = _find_marked_runs(
            self.first_of_its_kind & is_salted, self.offsets
        )
        runs = Runs.of(
            *flatten_bytes(
                extract_byte_ranges(self.data, starts, lengths + window - 1)
            ),
            window,
            anchor_bytes,
        )
        positions = starts[runs.text] + runs.start
        piece_ids = np.searchsorted(self.offsets, positions, side="right") - 1
        return pa.record_batch(
            {
                "key": source_rows["key"].take(piece_ids),
                "start": np.int32(
                    source_rows["start"].to_numpy()[piece_ids]
                    + positions
                    - self.offsets[piece_ids]
                ),
                "windows": runs.windows,
                "anchor": runs.anchor,
                "occurrences": runs.occurrences,
                "piece": extract_byte_ranges(
                    self.data, positions, runs.windows + window - 1
                ),
            }
        )


def _compare_pieces(
    pieces: DataFrame, window: int, next_anchor_bytes: int, turn: int
) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in filter(len, _blocks(batches)):
            block = _SortedBlock.of(rows, window)
            yield block.repeats()
            yield block.refiled(window, next_anchor_bytes)

    salt = pmod(xxhash64("key", "start", lit(turn)), "parts")
    partitioned = pieces.repartition("anchor", salt).sortWithinPartitions("anchor")
    return stage_to_parquet(
        partitioned.mapInArrow(compare_partition, _COMPARISON_SCHEMA), "compared-pieces"
    )


def _merge_spans(ranges: DataFrame, window: int) -> DataFrame:
    """Merge each text's ranges of duplicate windows into maximal byte spans."""
    window_spec = "PARTITION BY key ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        ranges.selectExpr("key", "start", f"start + windows + {window - 1} AS stop")
        .distinct()
        .selectExpr("*", f"start > {prev_max_stop} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS span")
        .groupBy("key", "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("end")).alias(
                "bytes"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("bytes")).alias("spans"))
    )


def _find_repeated_spans(texts: DataFrame, window: int, group_pieces: int) -> DataFrame:
    """Return the ``key`` and ``spans`` of each text that contains a duplicate window."""
    anchor_bytes = max(window // 5, 1)
    runs = stage_to_parquet(_compute_anchors(texts, window, anchor_bytes), "anchors")
    pieces = _extract_run_bytes(
        texts, _with_partition_counts(runs, group_pieces), window
    )
    duplicate_dfs = []
    while True:
        anchor_bytes = window - (window - anchor_bytes) // _NARROWING_FACTOR
        compared = _compare_pieces(
            pieces, window, anchor_bytes, turn=len(duplicate_dfs)
        )
        duplicate_dfs.append(compared.where("anchor IS NULL"))
        unresolved = compared.where("anchor IS NOT NULL")
        if unresolved.isEmpty():
            return stage_to_parquet(
                _merge_spans(reduce(DataFrame.union, duplicate_dfs), window),
                "repeated-spans",
            )
        pieces = _with_partition_counts(unresolved, group_pieces)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def drop_ranges(data: bytes, ranges: list[dict]) -> bytes:
        bounds = [
            0,
            *(offset for span in ranges for offset in span.values()),
            len(data),
        ]
        return b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        [
            ranges and drop_ranges(data.as_py(), ranges)
            for data, ranges in zip(texts, spans.to_pylist())
        ],
        pa.binary(),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    text: str = "text",
    id_column: str = "doc_id",
    group_pieces: int = 1024,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same text, but a match never
    spans texts. Every row is kept, null texts are treated as empty, and duplicate rows count as repeats. IDs only
    help distribute copies of a text across partitions, and may be null or non-unique.

    Args:
        group_pieces: Maximum number of pieces per anchor before it is salted. Does not affect the result.

    Returns:
        ``docs`` with two columns added or replaced: ``repeated_spans``, the maximal removed spans as byte offsets
        ``start`` and ``end`` (exclusive), and ``kept_bytes``, the remaining bytes. A span boundary may fall inside
        a multi-byte character.
    """
    if min_bytes < 1 or group_pieces < 2:
        raise ValueError("A window needs a byte, and a group room for two pieces")
    data = coalesce(col(text), lit("")).cast("binary")
    key = unhex(
        md5(
            concat_ws(
                ":",
                col(id_column).cast("string"),
                octet_length(data).cast("string"),
                text,
            )
        )
    )
    spans = _find_repeated_spans(
        docs.select(key.alias("key"), data.alias("data")), min_bytes, group_pieces
    )

    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    joined = docs.withColumn(key_col, key).join(
        spans.toDF(key_col, spans_col).hint("shuffle_hash"), key_col, "left"
    )
    kept_bytes = arrow_udf(_remove_spans, "binary")(
        when(isnotnull(spans_col), data), spans_col
    )
    output_columns = {
        "repeated_spans": coalesce(spans_col, array()),
        "kept_bytes": coalesce(kept_bytes, data),
    }
    return joined.withColumns(output_columns).drop(key_col, spans_col)
