"""Data quality checks on the permit table, upstream of the dashboard."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.functions import text
from landloom.operators.comparison import profile_columns, reconcile
from landloom.sources.datasets import read_table
from landloom.sources.stored import publish
from landloom.workspace import run_concurrently

# Predicates that mark a permit row as invalid. A predicate that evaluates to null is not a violation.
QUALITY_RULES = {
    "no_id": "permit_id IS NULL OR trim(permit_id) = ''",
    "decided_before_received": "app_decision_date < received_date",
    "expires_before_issued": "current_expiry_date_calc < issue_date",
    "negative_area": "harvest_area < 0",
    "bad_guid": "length(road_section_guid) != 16",
}


def permit_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid permits, quarantine invalid ones with their reasons, and return each row's validation result."""
    violations = ", ".join(
        f"IF({predicate}, '{rule}', NULL)" for rule, predicate in QUALITY_RULES.items()
    )
    validated = read_table(spark, data_dir, "permits").selectExpr(
        "*", f"concat_ws(',', {violations}) AS reasons"
    )
    valid, quarantined = run_concurrently(
        spark,
        lambda: publish(
            validated.where("reasons = ''").drop("reasons"), output_dir, "valid_permits"
        ),
        lambda: publish(
            validated.where("reasons != ''"), output_dir, "quarantined_permits"
        ),
    )
    return valid.unionByName(quarantined, allowMissingColumns=True).selectExpr(
        "permit_id",
        "source_system_acronym",
        "received_date",
        "reasons IS NULL AS is_valid",
        "reasons",
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the permit table to size the target schema and detect empty columns."""
    return profile_columns(read_table(spark, data_dir, "permits"))


def reconcile_permits(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Reconcile a permit replica against its source, by source system and update month."""
    return reconcile(
        source,
        replica,
        {
            "source_system_acronym": "source_system_acronym",
            "update_month": "trunc(update_date, 'month')",
        },
    )


def shape_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys that have no shape, no permit, or multiple shapes that cause fan-out."""
    key_sources = [
        ("permits", "harvest", "string(hva_skey)"),
        ("permits", "road", text.guid_hex("road_section_guid")),
        ("harvest_shapes", "harvest", "string(hva_skey)"),
        ("road_shapes", "road", "lower(road_section_guid)"),
    ]
    key_dfs = (
        read_table(spark, data_dir, table).selectExpr(
            f"'{link_type}' AS link",
            f"{key_expr} AS link_key",
            f"{table == 'permits'} AS of_permit",
        )
        for table, link_type, key_expr in key_sources
    )
    return (
        reduce(DataFrame.unionByName, key_dfs)
        .where("link_key IS NOT NULL")
        .groupBy("link", "link_key")
        .agg(
            expr("count_if(of_permit) AS permit_rows"),
            expr("count_if(NOT of_permit) AS shape_rows"),
        )
        .where("permit_rows = 0 OR shape_rows != 1")
        .selectExpr(
            "*",
            "CASE WHEN shape_rows = 0 THEN 'no_shape' WHEN permit_rows = 0 THEN 'no_permit' ELSE 'multiplies' END "
            "AS problem",
            "permit_rows * greatest(shape_rows - 1, 0) AS added_rows",
        )
    )
