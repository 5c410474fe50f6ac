"""Window calculations over groups that may be too large for one task."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from landloom.workspace import materialize

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned by group keys and sort order, so that a large group spans many partitions.

    Windows are evaluated within each partition (chunk). The carry-over from a group's other chunks is
    computed from one summary row per chunk. ``order`` must be unique within a group.
    """

    rows: DataFrame
    chunked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], order_by: list[str]) -> "OrderedGroups":
        """Range-partition ``df`` into chunks. The result is materialized because the boundaries are sampled."""
        chunked_df = materialize(
            df.repartitionByRange(*keys, *order_by).selectExpr(
                "*", "spark_partition_id() AS _chunk"
            )
        )
        return cls(chunked_df, chunked_df, tuple(keys), tuple(order_by))

    def with_running(
        self, output_col: str, agg_func: str, value_expr: str, following: bool = False
    ) -> "OrderedGroups":
        """Add the 'sum', 'max' or 'min' of ``value_expr`` over the group's preceding (or following) rows."""

        def build_over_clause(
            partition_by: tuple[str, ...], order_by: tuple[str, ...]
        ) -> str:
            sort_order = ", ".join(
                f"{column} {'DESC' if following else 'ASC'}" for column in order_by
            )
            return f"""OVER (PARTITION BY {", ".join(partition_by) or "true"} ORDER BY {sort_order}
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

        chunk_keys = (*self.keys, "_chunk")
        # Only a chunk's first or last group can span other chunks, so this has at most one row per chunk.
        carryover_df = (
            self.chunked.groupBy(*chunk_keys)
            .agg(expr(f"{agg_func}({value_expr}) AS _whole"))
            .selectExpr(
                f"struct({', '.join(chunk_keys)}) AS _into",
                f"{agg_func}(_whole) {build_over_clause(self.keys, ('_chunk',))} AS _carried",
            )
            .where("_carried IS NOT NULL")
        )
        result_df = (
            self.rows.selectExpr(
                "*",
                f"{agg_func}({value_expr}) {build_over_clause(chunk_keys, self.order)} AS _local",
            )
            .join(
                broadcast(carryover_df),
                expr(f"struct({', '.join(chunk_keys)}) = _into"),
                "left",
            )
            .withColumn(
                output_col,
                expr(_COMBINE_TEMPLATES[agg_func].format("_local", "_carried")),
            )
            .drop("_local", "_carried", "_into")
        )
        return replace(self, rows=result_df)

    def with_row_number(self, output_col: str) -> "OrderedGroups":
        """Add the 1-based row number within each group."""
        with_counts = self.with_running(output_col, "sum", "1")
        return replace(
            self,
            rows=with_counts.rows.withColumn(
                output_col, expr(f"int({output_col} + 1)")
            ),
        )

    def with_neighbour(
        self, output_col: str, value_expr: str, following: bool = False
    ) -> "OrderedGroups":
        """Add the lag (or lead) of ``value_expr`` within each group; null if there is no such row."""
        sortable_value = f"struct({', '.join(self.order)}, {value_expr} AS _value)"
        with_adjacent = self.with_running(
            output_col, "min" if following else "max", sortable_value, following
        )
        return replace(
            self,
            rows=with_adjacent.rows.withColumn(
                output_col, expr(f"{output_col}._value")
            ),
        )

    def where(self, condition: str) -> "OrderedGroups":
        """Filter by ``condition``; subsequent calculations use only the remaining rows."""
        filtered_df = materialize(self.rows.where(condition))
        return replace(self, rows=filtered_df, chunked=filtered_df)

    def result(self) -> DataFrame:
        """Return the DataFrame with all added columns."""
        return self.rows.drop("_chunk")
