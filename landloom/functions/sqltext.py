"""Small helpers for writing Spark SQL expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column or table name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string literal, escaping dollar signs to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def let(body: str, **bindings: str) -> str:
    """Evaluate each expression once and bind it to a name in ``body``. Bindings may reference earlier ones.

    This works because ``aggregate`` over an empty array passes its initial value directly to the finish lambda.
    """
    for name, expr in reversed(bindings.items()):
        body = f"aggregate(array(), {expr}, (_kept, _none) -> _kept, {name} -> {body})"
    return body


def total(values: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (_sum, _term) -> _sum + _term)"


def with_computed_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns, evaluating each expression exactly once per row.

    Catalyst inlines deterministic projections into every filter and lambda that references them, repeating
    expensive geometry computations. Adding ``spark_partition_id()`` makes each expression non-deterministic,
    which prevents inlining. It also blocks predicate pushdown, so apply filters that should reach the scan first.
    """
    for name, expr in columns.items():
        rows = rows.withColumn(
            name, F.expr(f"IF(spark_partition_id() < 0, NULL, {expr})")
        )
    return rows
