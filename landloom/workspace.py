"""Utilities for reliable checkpointing, repartitioning and running Spark actions concurrently."""

import operator
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_REPARTITION_BYTES_PER_CORE = 32 * 1024 * 1024


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is accessible to all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="landloom-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no explicit output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that downstream branches don't recompute them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL ``aggregates`` over them in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr(sql).alias(name) for name, sql in aggregates.items()]
    )
    return materialize(observed_df), observation.get


def _scala_seq_to_list(seq: Any) -> list[Any]:
    return [seq.apply(i) for i in range(seq.size())]


def _get_scan_nodes(rows: DataFrame) -> list[Any]:
    leaves = _scala_seq_to_list(rows._jdf.queryExecution().analyzed().collectLeaves())
    return [leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation"]


def _get_input_file_sizes(rows: DataFrame) -> list[int]:
    """Return the size in bytes of each input file of ``rows``, using Spark's existing file index."""
    no_filter = rows.sparkSession._jvm.PythonUtils.toSeq([])
    relations = [scan.relation() for scan in _get_scan_nodes(rows)]
    file_relations = [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    partitions = [
        partition
        for relation in file_relations
        for partition in _scala_seq_to_list(
            relation.location().listFiles(no_filter, no_filter)
        )
    ]
    return [
        file.getLen()
        for partition in partitions
        for file in _scala_seq_to_list(partition.files())
    ]


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small file-based input across all cores before compute-intensive work.

    Spark sizes tasks by bytes. Large inputs already produce enough tasks, so they are not shuffled.
    """
    scans = _get_scan_nodes(rows)
    if rows.isStreaming or not scans:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = sum(int(str(scan.stats().sizeInBytes())) for scan in scans)
    return (
        rows.repartition(num_cores)
        if input_bytes < num_cores * _REPARTITION_BYTES_PER_CORE
        else rows
    )


def repartition_if_skewed(rows: DataFrame) -> DataFrame:
    """Apply :func:`repartition_if_small` only if the input is skewed across cores.

    If every file is smaller than twice the average bytes per core, the scan already balances the work.
    """
    repartitioned_df = repartition_if_small(rows)
    if repartitioned_df is rows:
        return rows
    file_sizes = _get_input_file_sizes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if max(file_sizes, default=0) < 2 * sum(file_sizes) / num_cores
        else repartitioned_df
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, submitting them and returning their results in order."""
    if at_once == 1 or len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        return list(pool.map(operator.call, thread_targets))
