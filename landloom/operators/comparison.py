"""Schema-agnostic table comparison and profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from landloom.functions.sqltext import literal, quoted

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def diff_by_key(
    old: DataFrame, new: DataFrame, key: str, compare_columns: list[str]
) -> DataFrame:
    """Return one row per unique ``key`` that was added, removed or changed in ``compare_columns``.

    The result has the key, ``change_kind``, the full ``old`` and ``new`` rows as structs, and the
    names of the ``changed_columns``. Comparisons are null-safe.
    """
    joined = old.selectExpr(key, "struct(*) AS old").join(
        new.selectExpr(key, "struct(*) AS new"), key, "full"
    )
    diff_exprs = ", ".join(
        f"IF(old.{quoted(column)} <=> new.{quoted(column)}, NULL, {literal(column)})"
        for column in compare_columns
    )
    return joined.selectExpr(
        key,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        "old",
        "new",
        f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
    ).where("changed_columns IS DISTINCT FROM ''")


def reconcile(
    source: DataFrame, replica: DataFrame, group_by: dict[str, str]
) -> DataFrame:
    """Compare two keyless tables as multisets of rows and aggregate the differences by group.

    ``group_by`` maps column names to SQL expressions. ``missing_rows`` counts the occurrences in the
    source in excess of those in the replica, and ``extra_rows`` the reverse. Each row is reduced to a
    SHA-256 digest before the shuffle, so shuffle size is independent of table width.
    """
    options = f"map('timestampFormat', '{_TIMESTAMP_FORMAT}XXX', 'timestampNTZFormat', '{_TIMESTAMP_FORMAT}')"
    digest = f"unhex(sha2(to_json(struct({', '.join(map(quoted, source.columns))}), {options}), 256)) AS _digest"
    group_exprs = [f"{expr} AS {name}" for name, expr in group_by.items()]
    combined = source.selectExpr(*group_exprs, digest, "true AS _original").unionByName(
        replica.selectExpr(*group_exprs, digest, "false AS _original")
    )
    digest_counts = combined.groupBy(*group_by, "_digest").agg(
        F.expr("count_if(_original) AS _wanted"),
        F.expr("count_if(NOT _original) AS _found"),
    )
    return digest_counts.groupBy(*group_by).agg(
        F.expr("sum(_wanted) AS source_rows"),
        F.expr("sum(_found) AS replica_rows"),
        F.expr("sum(greatest(_wanted - _found, 0)) AS missing_rows"),
        F.expr("sum(greatest(_found - _wanted, 0)) AS extra_rows"),
    )


def _normalize_value(position: int, field: StructField) -> str:
    """Build SQL that converts a column to a common struct: bigint for integers and dates, binary otherwise."""
    value = quoted(field.name)
    number, raw, size = "NULL", "NULL", "NULL"
    if isinstance(field.dataType, DateType):
        number = f"unix_date({value})"
    elif isinstance(field.dataType, IntegralType):
        number = value
    elif isinstance(field.dataType, StringType | BinaryType):
        raw, size = value, f"length({value})"
    else:
        # Adding zero normalizes -0.0 to 0.0.
        raw = (
            f"string({value} + 0)"
            if isinstance(field.dataType, DoubleType | FloatType)
            else f"string({value})"
        )
    return f"named_struct('position', {position}, 'number', bigint({number}), 'raw', binary({raw}), 'size', int({size}))"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts, max string or binary length, and integer or date min and max.

    The table is scanned once and unpivoted into (column, value) counts, which are partially aggregated before
    the shuffle. This avoids a distinct count per column, each of which would duplicate every row.
    """
    fields = list(enumerate(df.schema, start=1))
    unpivoted = df.selectExpr(
        f"inline(array({', '.join(_normalize_value(*field) for field in fields)}))"
    )
    value_counts = unpivoted.groupBy("position", "number", "raw", "size").count()
    zero_counts = df.sparkSession.range(1, len(fields) + 1, numPartitions=1).selectExpr(
        "int(id) AS position", "0L AS count"
    )
    column_names = ", ".join(literal(field.name) for _, field in fields)
    date_flags = ", ".join(
        str(isinstance(field.dataType, DateType)) for _, field in fields
    )

    def format_value(number: str) -> str:
        return (
            f"IF(element_at(array({date_flags}), position), string(date_from_unix_date(try_cast({number} AS int))), "
            f"string({number}))"
        )

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(number IS NULL AND raw IS NULL, count, 0)) AS null_count"),
            F.expr("count_if(number IS NOT NULL OR raw IS NOT NULL) AS distinct_count"),
            F.expr("max(size) AS max_length"),
            F.expr(f"{format_value('min(number)')} AS min_value"),
            F.expr(f"{format_value('max(number)')} AS max_value"),
        )
        .selectExpr(f"element_at(array({column_names}), position) AS column_name", "*")
    )
