"""Dry runs of source extracts that load no data into the warehouse."""

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from landloom.plans.warehouse.nightly import (
    open_source,
    read_manifest,
    get_source_tables,
)
from landloom.replication.control import CONTROL_TABLE, active_tables
from landloom.replication.refresh import TABLES_AT_ONCE, geometry_copy
from landloom.sources.catalogs import Source
from landloom.sources.datasets import read_table
from landloom.workspace import run_concurrently

_DRY_RUN_SCHEMA = "application_name string, position int, table_name string, column_count int, row_count bigint, error string"


def _dry_run_query(
    source: Source, sql: str | None
) -> tuple[int | None, int | None, str | None]:
    if not sql:
        return None, None, "NO_QUERY"
    try:
        extract = source.query(sql)
        observation = Observation()
        extract.observe(observation, expr("count(*) AS rows")).write.format(
            "noop"
        ).mode("append").save()
        return len(extract.columns), observation.get["rows"], None
    except PySparkException as error:
        return None, None, error.getCondition() or str(error)
    except Py4JJavaError as error:
        return None, None, error.java_exception.getMessage()


def custom_sql_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each active custom query, reporting its column and row counts or the error the nightly run would hit."""
    control = active_tables(read_table(spark, data_dir, CONTROL_TABLE)).where(
        "customsql_ind = 'Y'"
    )
    queries = control.select(
        "application_name", "position", "source_table_name", "customsql_query"
    ).collect()
    sources = {
        name: open_source(spark, data_dir, get_source_tables(name))
        for name in {row[0] for row in queries}
    }
    tasks = [
        partial(_dry_run_query, sources[row.application_name], row.customsql_query)
        for row in queries
    ]
    results = run_concurrently(spark, *tasks, at_once=TABLES_AT_ONCE)
    return spark.createDataFrame(
        [row[:3] + result for row, result in zip(queries, results)], _DRY_RUN_SCHEMA
    )


def geometry_scan(
    spark: SparkSession, data_dir: str, manifest_name: str = "road_geometry.json"
) -> DataFrame:
    """Preview a geometry manifest's extract: the listed columns and WKT of each row that has a geometry."""
    copy_spec, columns = geometry_copy(
        spark, read_manifest(spark, data_dir, manifest_name)
    )
    return open_source(
        spark, data_dir, ("harvest_shapes", "road_shapes")
    ).read_geometry(copy_spec.source_schema, copy_spec.table_name, columns)
