"""Deduplicate to one row per key, using partial aggregation to reduce skewed keys before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landloom.functions.sqltext import quoted


def _select_row_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(
        quoted(column) for column in df.columns if column not in keys
    )
    deduplicated_df = df.groupBy(*keys).agg(
        expr(
            f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)})) AS _picked"
        )
    )
    return deduplicated_df.select(
        *[
            quoted(column) if column in keys else f"_picked.{quoted(column)}"
            for column in df.columns
        ]
    )


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the first row for each key, sorted by the ``order_by`` SQL expressions with nulls first."""
    return _select_row_per_key(df, keys, order_by, "min_by")


def last_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the last row for each key, sorted by the ``order_by`` SQL expressions with nulls first."""
    return _select_row_per_key(df, keys, order_by, "max_by")
