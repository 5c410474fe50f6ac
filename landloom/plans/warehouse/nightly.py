"""Nightly jobs that use the data directory as the source and a directory of stored tables as the warehouse."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from landloom.functions import shapes
from landloom.functions.sqltext import literal
from landloom.operators import features
from landloom.plans.permits.locator import locate_permits
from landloom.replication.control import CONTROL_TABLE, plan_runs
from landloom.replication.refresh import (
    Outcome,
    Status,
    refresh_audited,
    refresh_geometry,
)
from landloom.sources.audit_files import AUDIT_TABLE
from landloom.sources.catalogs import Source, TableSet, Target, Warehouse
from landloom.sources.datasets import SCHEMAS, read_table
from landloom.workspace import new_output_path, run_concurrently

SOURCE_SCHEMA = "registry"
CONTROL_SCHEMA = "control"
HARVEST_MANIFEST = "harvest_geometry.json"

DASHBOARD_APPLICATION = "dashboard"
DASHBOARD_SOURCES = (
    "permits",
    "harvest_shapes",
    "road_shapes",
    "boundaries",
    "place_names",
)
DASHBOARD_SCHEMA = "dashboard_copy"
DASHBOARD_TABLE = "located_permits"

PERMIT_APPLICATION = "permit"
PERMIT_SOURCES = (
    "permits",
    "authorizations",
    "tenure_changes",
    "parcels",
    "road_shapes",
    "harvest_shapes",
    "place_names",
)
PERMIT_SCHEMA = "permit_copy"

_log = logging.getLogger(__name__)


def get_source_tables(application: str) -> Sequence[str]:
    """Return the source tables for an application's nightly run, defaulting to all replicated tables."""
    tables_by_application = {
        PERMIT_APPLICATION: PERMIT_SOURCES,
        DASHBOARD_APPLICATION: DASHBOARD_SOURCES,
    }
    return tables_by_application.get(
        application, sorted({*PERMIT_SOURCES, *DASHBOARD_SOURCES})
    )


def open_source(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> TableSet:
    """Expose the given tables from a data directory as the source schema."""
    return TableSet(
        spark,
        SOURCE_SCHEMA,
        {name: read_table(spark, data_dir, name) for name in table_names},
    )


def open_warehouse(
    spark: SparkSession, output_dir: str | None, source: TableSet, replica_schema: str
) -> Warehouse:
    """Open the warehouse in ``output_dir`` and create an empty replica for each source table that has none."""
    warehouse = Warehouse(spark, output_dir or new_output_path(spark, "warehouse"))
    for name, df in source.tables.items():
        warehouse.table(replica_schema, name).create(df.schema)
    return warehouse


def init_control_and_audit_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> None:
    """Copy the control table from the data directory to the warehouse, and seed the audit log if it is missing."""
    table_names = (
        [CONTROL_TABLE]
        if warehouse.table(CONTROL_SCHEMA, AUDIT_TABLE).exists()
        else [CONTROL_TABLE, AUDIT_TABLE]
    )

    def copy_table(name: str) -> None:
        warehouse.table(CONTROL_SCHEMA, name).replace(read_table(spark, data_dir, name))

    run_concurrently(spark, *[partial(copy_table, name) for name in table_names])


def read_manifest(spark: SparkSession, data_dir: str, name: str) -> str:
    """Read the text of the named manifest from the data directory."""
    manifest_row = (
        read_table(spark, data_dir, "manifests")
        .where(col("manifest_name") == name)
        .first()
    )
    if manifest_row is None:
        raise LookupError(f"There is no manifest {name}")
    return manifest_row.body


def replication_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each application's replication plan: its tables, load order and extract queries."""
    return plan_runs(read_table(spark, data_dir, CONTROL_TABLE))


def replicate_geometry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the spatial table of harvest shapes from its manifest, and return a summary of each stored shape."""
    source = open_source(spark, data_dir, ["harvest_shapes"])
    warehouse = Warehouse(spark, output_dir or new_output_path(spark, "warehouse"))
    outcome = refresh_geometry(
        spark, read_manifest(spark, data_dir, HARVEST_MANIFEST), source, warehouse
    )

    harvest_df = source.tables["harvest_shapes"]
    attribute_cols = harvest_df.drop("geometry").columns
    target = warehouse.table(outcome.copy.target_schema, outcome.copy.table_name)
    if outcome.status is Status.FAILED:
        target.create(
            features.with_shape(harvest_df)
            .selectExpr("shape AS geometry", *attribute_cols)
            .schema
        )
    return target.read().selectExpr(
        *attribute_cols,
        "geometry.kind",
        "geometry.srid",
        f"{shapes.point_count('geometry')} AS point_count",
        *shapes.bbox_columns("geometry"),
    )


def _with_target_row_counts(
    audit_df: DataFrame, application: str, run_date: date, outcomes: list[Outcome]
) -> DataFrame:
    """Add ``target_rows`` to a run's success rows, one load per row, since a table may be listed more than once."""
    successes = [outcome for outcome in outcomes if outcome.status is Status.SUCCESS]
    load_literals = ", ".join(
        f"({literal(outcome.copy.table_name)}, {outcome.rows}L)"
        for outcome in successes
    )
    loads_expr = (
        f"CAST(array({load_literals}) AS array<struct<name: string, rows: bigint>>)"
    )
    row_count_expr = (
        f"element_at(filter({loads_expr}, _load -> _load.name = table_name), turn).rows"
    )
    succeeded_in_run = f"""application_name = {literal(application)} AND batch_run_date = DATE'{run_date}'
        AND status = '{Status.SUCCESS}'"""
    with_counts_df = (
        audit_df.where(succeeded_in_run)
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY table_name ORDER BY status) AS turn"
        )
        .selectExpr(*audit_df.columns, f"{row_count_expr} AS target_rows")
    )
    return with_counts_df.unionByName(
        audit_df.where(f"NOT ({succeeded_in_run})"), allowMissingColumns=True
    )


def replicate_audited(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Refresh the permit application's tables, applying their custom SQL, and return the full audit log.

    This run's success rows include the loaded row count in ``target_rows``. ``run_date`` defaults to today.
    """
    run_date = run_date or date.today()
    source = open_source(spark, data_dir, PERMIT_SOURCES)
    warehouse = open_warehouse(spark, output_dir, source, PERMIT_SCHEMA)
    init_control_and_audit_tables(spark, data_dir, warehouse)
    outcomes = refresh_audited(
        spark, CONTROL_SCHEMA, PERMIT_APPLICATION, source, warehouse, run_date
    )
    audit_df = warehouse.table(CONTROL_SCHEMA, AUDIT_TABLE).read()
    return _with_target_row_counts(audit_df, PERMIT_APPLICATION, run_date, outcomes)


def refresh_dashboard(
    spark: SparkSession,
    application: str,
    source: Source,
    target: Target,
    run_date: date | None = None,
    replica_schema: str = DASHBOARD_SCHEMA,
    control_schema: str = CONTROL_SCHEMA,
) -> list[Outcome]:
    """Replicate an application's tables, locate the permits from the replicas and publish them.

    If any table fails to replicate, the dashboard table is left unchanged. Every step replaces its table
    atomically, so an interrupted run is safe to retry.
    """
    outcomes = refresh_audited(
        spark, control_schema, application, source, target, run_date
    )
    failed_tables = [
        outcome.copy.table_name
        for outcome in outcomes
        if outcome.status is Status.FAILED
    ]
    if failed_tables:
        _log.error(
            "The dashboard table is held back, because these tables failed: %s",
            failed_tables,
        )
        return outcomes
    replicas = {
        name: target.table(replica_schema, name).read() for name in DASHBOARD_SOURCES
    }
    target.table(replica_schema, DASHBOARD_TABLE).replace(locate_permits(**replicas))
    return outcomes


def nightly_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the nightly refresh end to end, and aggregate the published table by system, region and district."""
    source = open_source(spark, data_dir, DASHBOARD_SOURCES)
    warehouse = open_warehouse(spark, output_dir, source, DASHBOARD_SCHEMA)
    init_control_and_audit_tables(spark, data_dir, warehouse)
    schema_ddl = f"{SCHEMAS['permits']}, nr_region string, nr_district string, latitude double, longitude double"
    dashboard = warehouse.table(DASHBOARD_SCHEMA, DASHBOARD_TABLE).create(
        StructType.fromDDL(schema_ddl)
    )
    refresh_dashboard(spark, DASHBOARD_APPLICATION, source, warehouse, run_date)

    has_coordinates = "latitude IS NOT NULL AND longitude IS NOT NULL"
    return (
        dashboard.read()
        .groupBy("source_system_acronym", "nr_region", "nr_district")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT permit_id) AS permit_count"),
            expr(f"count_if({has_coordinates}) AS located_rows"),
            expr(f"avg(IF({has_coordinates}, latitude, NULL)) AS mean_latitude"),
            expr(f"avg(IF({has_coordinates}, longitude, NULL)) AS mean_longitude"),
        )
    )
