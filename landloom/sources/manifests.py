"""Parse JSON manifests that list the tables, or the columns of a spatial table, to replicate."""

from pyspark.sql import DataFrame

from landloom.functions.sqltext import with_computed_columns
from landloom.sources.json_files import as_text, parse_document

# A table manifest has a sor_object array; a geometry manifest has a source_columns string instead.
MANIFEST_SCHEMA = """struct<
    init: struct<source_schema: string, target_schema: string, source_table: string>,
    sor_object: array<struct<obj: string, cdc_column: string>>,
    source_columns: variant>"""


def parse_manifests(manifests_df: DataFrame) -> DataFrame:
    """Parse manifests (``manifest_name``, ``body``) into one row per table or column, in manifest order.

    ``kind`` is 'table' or 'geometry'. Any other body produces one 'unreadable' row at position 0.
    """
    tables_expr = """transform(manifest.sor_object, _entry -> named_struct('kind', 'table',
        'source_table', upper(_entry.obj), 'target_table', _entry.obj, 'column_name', _entry.cdc_column))"""
    source_columns = as_text("manifest.source_columns")
    columns_expr = f"""transform(split({source_columns}, ','), _column -> named_struct('kind', 'geometry',
        'source_table', manifest.init.source_table, 'target_table', lower(manifest.init.source_table),
        'column_name', lower(trim(_column))))"""
    return (
        with_computed_columns(
            manifests_df,
            manifest=parse_document("body", MANIFEST_SCHEMA),
            entries=f"coalesce({tables_expr}, {columns_expr})",
        )
        .where("entries IS NULL OR size(entries) > 0")
        .selectExpr(
            "manifest_name",
            "IF(entries IS NULL, NULL, manifest.init) AS init",
            "posexplode_outer(entries) AS (_at, entry)",
        )
        .selectExpr(
            "manifest_name",
            "coalesce(_at + 1, 0) AS position",
            "coalesce(entry.kind, 'unreadable') AS kind",
            "init.source_schema",
            "init.target_schema",
            "entry.source_table",
            "entry.target_table",
            "entry.column_name",
        )
    )
