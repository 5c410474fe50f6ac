"""The ``warc`` data source, which reads and writes web archives on any file system that PyArrow supports."""

import io
import operator
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landloom.llm.warc_records import (
    gzip_member,
    join_block,
    serialize_record,
    scan_records,
    split_block,
)

# Maps column names to the standard WARC headers they hold.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
OTHER_COLUMNS = ("file", "headers", "http_header", "payload")

_TYPES = {
    "content_length": "long",
    "headers": "map<string, string>",
    "payload": "binary",
}
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 1 << 10
_OPEN_COST_BYTES = 1 << 16
# Object stores implement rename as a copy, so renaming files sequentially is too slow.
_MAX_CONCURRENT_RENAMES = 32
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, options: (
        True if value in options else None if None in options else False
    ),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def _build_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}` {_TYPES.get(column, 'string')}" for column in columns)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), posixpath.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _header_value(headers: dict[str, str], column: str) -> str | int | None:
    value = headers.get(HEADER_COLUMNS.get(column, column).lower())
    return int(value) if column == "content_length" else value


def _is_header_filter(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, source.IsNull, source.IsNotNull)
    )
    return is_supported and condition.attribute[0] not in OTHER_COLUMNS


def _evaluate_filter(condition: source.Filter, headers: dict[str, str]) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, treating a missing header as null."""
    if isinstance(condition, source.Not):
        return (
            None
            if (child_result := _evaluate_filter(condition.child, headers)) is None
            else not child_result
        )
    value = _header_value(headers, condition.attribute[0])
    if isinstance(condition, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(condition, source.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


class WarcReader(source.DataSourceReader):
    """Bin-packs whole files into partitions and filters records by their headers before reading content blocks."""

    def __init__(self, schema: StructType, path: str, partition_bytes: int):
        self.schema = to_arrow_schema(schema)
        self.path = path
        self.partition_bytes = partition_bytes
        self.conditions: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self.conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[source.InputPartition]:
        filesystem, root = _store(self.path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            pattern = re.compile(r"(/[^/._][^/]*)+\.warc(\.gz)?")
            files = [
                file
                for file in entries
                if file.is_file and pattern.fullmatch(file.path, len(root.rstrip("/")))
            ]
        groups = [[]]
        remaining_bytes = self.partition_bytes
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file.size > remaining_bytes and groups[-1]:
                groups.append([])
                remaining_bytes = self.partition_bytes
            groups[-1].append(file.path)
            remaining_bytes -= file.size + _OPEN_COST_BYTES
        return [source.InputPartition(group) for group in groups]

    def _wanted(self, headers: dict[str, str]) -> bool:
        return all(
            _evaluate_filter(condition, headers) for condition in self.conditions
        )

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        header_columns = [
            column for column in self.schema.names if column not in OTHER_COLUMNS
        ]
        needs_block = not {"http_header", "payload"}.isdisjoint(self.schema.names)
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 18) as file:
            try:
                for headers, block in scan_records(file, self._wanted, needs_block):
                    row = {
                        column: _header_value(headers, column)
                        for column in header_columns
                    }
                    if needs_block:
                        row["http_header"], row["payload"] = split_block(headers, block)
                    yield row | {"file": path, "headers": headers}
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem = _store(self.path)[0]
        rows = []
        buffered_bytes = 0
        for path in partition.value:
            for row in self._rows(filesystem, path):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self.schema)


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(source.DataSourceArrowWriter):
    """Writes hidden staging files, then commits only those from successful task attempts once all tasks finish."""

    path: str
    level: int
    file_bytes: int

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_ROWS):
                for row in batch.slice(offset, _BATCH_ROWS).to_pylist():
                    if not all(row.get(column) for column in _REQUIRED_COLUMNS):
                        raise ValueError(
                            f"Every record needs {', '.join(_REQUIRED_COLUMNS)}"
                        )
                    headers = {
                        HEADER_COLUMNS.get(column, column): value
                        for column, value in row.items()
                        if value is not None
                        and column not in (*OTHER_COLUMNS, "content_length")
                    }
                    record = serialize_record(
                        headers, join_block(row.get("http_header"), row.get("payload"))
                    )
                    yield gzip_member(record, self.level) if self.level else record

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        (filesystem, root), records, names = (
            _store(self.path),
            self._records(iterator),
            [],
        )
        filesystem.create_dir(root)
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.level else ''}")
            with filesystem.open_output_stream(
                f"{root}/_{names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = _store(self.path)
        filesystem.create_dir(root)
        names = (name for message in messages for name in message.names)
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    lambda name: filesystem.move(f"{root}/_{name}", f"{root}/{name}"),
                    names,
                )
            )


class WarcDataSource(source.DataSource):
    """Python data source for WARC files. See ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema([*HEADER_COLUMNS, *OTHER_COLUMNS])

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            schema,
            self.options["path"],
            int(self.options.get("partitionBytes", 1 << 27)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever added to a folder; write in append mode"
            )
        options = self.options
        return WarcWriter(
            options["path"],
            int(options.get("level", 3)),
            int(options.get("fileBytes", 1 << 27)),
        )


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` in a session and enable filter pushdown for Python data sources.

    Spark retains only the filters most recently pushed down to a loaded Python source, so a DataFrame from
    ``load`` must not be reused with different filters. DataFrames from ``read_warc`` are safe to reuse.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves the format through the calling thread's active session, which is unset in a new thread.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (*HEADER_COLUMNS, *OTHER_COLUMNS),
    where: Column | str = "true",
) -> DataFrame:
    """Read a file, or all ``.warc`` and ``.warc.gz`` files under a directory, as one row per record.

    A corrupt file raises an error that includes its path.

    Args:
        columns: Any of ``HEADER_COLUMNS`` and ``OTHER_COLUMNS``. Any other name selects the header of that name.
            Content blocks are read only if ``payload`` or ``http_header`` is selected.
        where: A filter on the selected columns. Header predicates are pushed down to the scan, which skips
            the content blocks of non-matching records.
    """
    register(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    records = (
        spark.read.format("warc")
        .schema(_build_schema(columns))
        .load(path, partitionBytes=partition_bytes)
    )
    # The spark_partition_id() filter blocks pushdown of later filters, so every query pushes down the same ones.
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(
    records: DataFrame, path: str, level: int = 3, file_bytes: int = 1 << 27
) -> None:
    """Append WARC files to a directory, writing one record per row.

    ``http_header`` and ``payload`` form the content block, ``content_length`` is computed, ``file`` and ``headers``
    are ignored, and every other non-null value becomes a header. Readers trim spaces around header values.

    Args:
        level: The gzip compression level; 0 writes uncompressed files.
        file_bytes: The size at which a task rolls over to a new file.
    """
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(
        path, level=level, fileBytes=file_bytes
    )
