"""File-based tables with atomic commits.

Spark's built-in overwrite deletes before it writes, so a failure leaves a table empty or
partial. Here every write goes to a new directory, a *layer*, and then a small versioned commit file lists
the layers that make up the table. A batch writes only its own layer: layers are merged on read, and
the newer ones are compacted when there are too many. Nothing is deleted, so in-flight readers can finish.
"""

import json
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from landloom.functions.sqltext import quoted
from landloom.operators.picking import last_per_key
from landloom.sources.folders import Folder
from landloom.workspace import new_output_path

MAX_LAYERS = 12


class Batch(NamedTuple):
    """Identifies a batch for idempotent writes, by an increasing sequence number or a content hash."""

    source: str
    mark: int | str = 0


class _DataLayer(NamedTuple):
    """A data directory, plus an optional directory of delete keys that mask matching rows in earlier layers."""

    folder: str
    rows: int
    hidden_keys: str | None = None


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    layers: list[_DataLayer] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    newest_by: list[str] = field(default_factory=list)
    batches: dict[str, int | str] = field(default_factory=dict)


class StoredTable:
    """A table stored under ``path``, on any file system that Spark can access.

    Concurrent ``replace`` calls are last-writer-wins. Any other write fails on a commit conflict.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._log = Folder(spark, f"{path}/_commits")
        self._known = _Commit()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().version > 0

    @property
    def schema(self) -> StructType:
        """The table's current schema."""
        if not self.exists():
            raise LookupError(f"There is no table at {self.path}")
        return StructType.fromJson(self._known.schema)

    def locations(self) -> list[str]:
        """Return the directories referenced by the latest commit."""
        names = (
            name
            for layer in self._latest().layers
            for name in (layer.folder, layer.hidden_keys)
        )
        return [f"{self.path}/{name}" for name in names if name]

    def superseded(self) -> list[str]:
        """Return the directories that the table no longer references, so the storage owner can expire them."""
        all_paths = {
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if name.startswith("data-")
        }
        return sorted(all_paths.difference(self.locations()))

    def has(self, batch: Batch | None) -> bool:
        """Return whether this batch has already been applied."""
        last_batch_id = self._latest().batches.get(batch.source) if batch else None
        return last_batch_id is not None and (
            last_batch_id == batch.mark
            if isinstance(last_batch_id, str)
            else last_batch_id >= batch.mark
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._settled(self.schema, self._known.layers)

    def create(self, schema: StructType) -> "StoredTable":
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            with suppress(FileExistsError):
                self._commit(self._known, schema=schema.jsonValue())
        return self

    def replace(
        self,
        rows: DataFrame,
        keep_if_empty: bool = False,
        partition_by: tuple[str, ...] = (),
        **options: str,
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count.

        With ``keep_if_empty``, empty input leaves the table unchanged. A table written
        with ``partition_by`` supports only full overwrites.
        """
        layer = self._write(rows, partition_by, options)
        while layer.rows or not keep_if_empty:
            with suppress(FileExistsError):
                layers = [layer] if layer.rows else []
                self._commit(
                    self._latest(),
                    schema=rows.schema.jsonValue(),
                    layers=layers,
                    keys=[],
                    newest_by=[],
                )
                break
        return layer.rows

    def revise(
        self, transform: Callable[[DataFrame], DataFrame], batch: Batch | None = None
    ) -> None:
        """Rewrite the whole table by applying ``transform``, once per ``batch``. Intended for small tables."""
        if not self.has(batch):
            current_df, base_commit = self.read(), self._known
            self._commit(
                base_commit,
                batch,
                layers=[
                    self._write(
                        _cast_to_schema(transform(current_df), current_df.schema)
                    )
                ],
            )

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows by column name, once per ``batch``.

        Like ``upsert`` and ``substitute``, this creates the table if it doesn't exist.
        """
        if not self.create(rows.schema).has(batch):
            self._add_layer(rows, batch, self._known.keys, self._known.newest_by)

    def upsert(
        self,
        rows: DataFrame,
        keys: list[str],
        newest_by: list[str],
        batch: Batch | None = None,
    ) -> None:
        """Keep the latest row per key by ``newest_by``, so late or duplicate rows never overwrite newer ones."""
        if not self.create(rows.schema).has(batch):
            self._add_layer(last_per_key(rows, keys, newest_by), batch, keys, newest_by)

    def substitute(
        self, keys: DataFrame, rows: DataFrame, batch: Batch | None = None
    ) -> None:
        """Delete the stored rows that match ``keys`` on its columns (null-safe), and insert ``rows``."""
        if not self.create(rows.schema).has(batch):
            self._add_layer(rows, batch, keys.columns, [], keys)

    def _add_layer(
        self,
        rows: DataFrame,
        batch: Batch | None,
        keys: list[str],
        newest_by: list[str],
        delete_keys_df: DataFrame | None = None,
    ) -> None:
        base_commit = self._known
        schema = StructType.fromJson(self._known.schema)
        if base_commit.keys and (base_commit.keys, base_commit.newest_by) != (
            keys,
            newest_by,
        ):
            raise ValueError(
                f"The table at {self.path} is merged by other keys or by another rule"
            )
        layers = [
            *base_commit.layers,
            self._write_layer(schema, keys, rows, delete_keys_df),
        ]
        self._commit(base_commit, batch, layers=layers, keys=keys, newest_by=newest_by)
        if len(layers) > MAX_LAYERS:
            self._compact(schema)

    def _compact(self, schema: StructType) -> None:
        """Compact from the first layer no larger than all later layers combined, to limit write amplification."""
        base_commit = self._known
        row_counts = [layer.rows for layer in self._known.layers]
        start = next(
            (
                i
                for i in range(len(row_counts) - 1)
                if row_counts[i] <= sum(row_counts[i + 1 :])
            ),
            len(row_counts) // 2,
        )
        older_layers = base_commit.layers[:start]
        newer_layers = base_commit.layers[start:]
        delete_folders = [
            layer.hidden_keys
            for layer in newer_layers
            if layer.hidden_keys and older_layers
        ]
        delete_keys_df = (
            self._scan(_project_schema(schema, base_commit.keys), delete_folders)
            if delete_folders
            else None
        )
        self._commit(
            base_commit,
            layers=[
                *older_layers,
                self._write_layer(
                    schema,
                    base_commit.keys,
                    self._settled(schema, newer_layers),
                    delete_keys_df,
                ),
            ],
        )

    def _settled(self, schema: StructType, layers: list[_DataLayer]) -> DataFrame:
        """Merge layers on read. The first, largest layer isn't shuffled as long as the others are small."""
        keys = self._known.keys
        newest_by = self._known.newest_by
        folders = [layer.folder for layer in layers]
        if newest_by and len(layers) > 1:
            base_df = self._scan(schema, folders[:1])
            updates_df = self._scan(schema, folders[1:])
            unmatched_df, matched_df = (
                base_df.alias("a").join(
                    updates_df.alias("b"), _null_safe_join_condition(keys), how
                )
                for how in ("anti", "semi")
            )
            return unmatched_df.unionByName(
                last_per_key(matched_df.unionByName(updates_df), keys, newest_by)
            )
        delete_folders = {
            i: layer.hidden_keys
            for i, layer in enumerate(layers)
            if i and layer.hidden_keys
        }
        if not delete_folders:
            return self._scan(schema, folders)
        older_df = self._numbered(
            schema, dict(enumerate(folders[: max(delete_folders)]))
        ).alias("a")
        delete_keys_df = self._numbered(
            _project_schema(schema, keys), delete_folders
        ).alias("b")
        retained_df = older_df.join(
            delete_keys_df,
            _null_safe_join_condition(keys) & expr("a._layer < b._layer"),
            "anti",
        ).drop("_layer")
        return retained_df.unionByName(
            self._scan(schema, folders[max(delete_folders) :])
        )

    def _numbered(self, schema: StructType, folders: dict[int, str]) -> DataFrame:
        layer_dfs = (
            self._scan(schema, [folder]).withColumn("_layer", lit(i))
            for i, folder in folders.items()
        )
        return reduce(DataFrame.union, layer_dfs)

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            # The filter tells the optimizer that the relation is empty, so it can eliminate joins against it.
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
                for column in schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).where("false")
        df = (
            self.spark.read.schema(schema)
            .format(self._format)
            .load([f"{self.path}/{name}" for name in folders])
        )
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def _write_layer(
        self,
        schema: StructType,
        keys: list[str],
        rows: DataFrame,
        delete_keys_df: DataFrame | None,
    ) -> _DataLayer:
        layer = self._write(_cast_to_schema(rows, schema))
        if delete_keys_df is None:
            return layer
        return layer._replace(
            hidden_keys=self._write(
                _cast_to_schema(
                    delete_keys_df, _project_schema(schema, keys)
                ).distinct()
            ).folder
        )

    def _write(
        self,
        rows: DataFrame,
        partition_by: tuple[str, ...] = (),
        options: dict | None = None,
    ) -> _DataLayer:
        folder = f"data-{uuid.uuid4().hex}"
        observation = Observation()
        writer = (
            rows.observe(observation, expr("count(*) AS rows"))
            .write.format(self._format)
            .options(**(options or {}))
        )
        writer.partitionBy(*partition_by).save(f"{self.path}/{folder}")
        return _DataLayer(folder, observation.get["rows"])

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search, to avoid listing a long commit log."""
        version, step = self._known.version, 1
        while step:
            if self._log.exists(_commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known.version:
            commit_data = json.loads(self._log.read_text(_commit_name(version)))
            self._known = _Commit(
                **commit_data
                | {"layers": [_DataLayer(*layer) for layer in commit_data["layers"]]}
            )
        return self._known

    def _commit(
        self, base_commit: _Commit, batch: Batch | None = None, **changes
    ) -> None:
        batches = base_commit.batches | dict([batch] if batch else [])
        commit = replace(
            base_commit, version=base_commit.version + 1, batches=batches, **changes
        )
        self._log.publish_text(_commit_name(commit.version), json.dumps(asdict(commit)))
        self._known = commit


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"


def _project_schema(schema: StructType, columns: list[str]) -> StructType:
    return StructType([schema[column] for column in columns])


def _null_safe_join_condition(keys: list[str]) -> Column:
    return expr(" AND ".join(f"a.{quoted(key)} <=> b.{quoted(key)}" for key in keys))


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.selectExpr(
        *[
            f"CAST({quoted(c.name)} AS {c.dataType.simpleString()}) AS {quoted(c.name)}"
            for c in schema
        ]
    )


def output_table(
    spark: SparkSession, output_dir: str | None, name: str, file_format: str = "parquet"
) -> StoredTable:
    """Return the table ``name`` under ``output_dir``, defaulting to a new path in the shared directory."""
    return StoredTable(
        spark,
        f"{output_dir}/{name}" if output_dir else new_output_path(spark, name),
        file_format,
    )


def publish(
    rows: DataFrame,
    output_dir: str | None,
    name: str,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Overwrite a job's output table with ``rows``, and read back the committed data."""
    table = output_table(rows.sparkSession, output_dir, name)
    table.replace(rows, partition_by=partition_by)
    return table.read()
