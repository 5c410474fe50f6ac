"""Utilities for passing text to NumPy in size-bounded Arrow batches and for indexing ragged arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode_outer

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 12


def chunk_by_size(
    sizes: np.ndarray, max_size: int, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of consecutive items within both limits. An item larger than ``max_size`` gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        size_stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, side="right")
        )
        stop = min(max(size_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.Array], max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    """Split text or list batches on row boundaries, so memory use scales with the limit or the largest row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
        )
        for chunk in chunk_by_size(
            length_fn(batch).fill_null(0).to_numpy(), max_size, max_rows
        ):
            yield batch[chunk]


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_size: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Callable[[Column | str], Column]:
    """Wrap an Arrow array function as a single-column UDF. The DataFrame's other columns stay in the JVM."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, slice_batches(batches, max_size, max_rows))

    return arrow_udf(apply_to_slices, return_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names.

    The struct is wrapped in an explode, since Spark would otherwise re-evaluate it for every filter on a field.
    """
    temp_col = unique_column_name(df, "computed")
    exploded_df = df.select("*", explode_outer(array(struct)).alias(temp_col))
    fields = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run: index 0 and every index where any key changes value."""
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Copy byte ranges from ``data`` into a binary array. Ranges may overlap."""
    buffer = data.tobytes()
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` in order of first appearance and return the codes and unique values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def rows_to_binary(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    """Convert matrix rows to fixed-size binary values that Arrow can sort and dictionary-encode."""
    matrix = np.ascontiguousarray(matrix)
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )


def windows_at(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a window of ``width`` values at each start index, one window per row."""
    if not len(starts):
        return np.empty((0, width), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, width)[starts]
