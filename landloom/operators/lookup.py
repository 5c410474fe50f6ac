"""Lookup joins that handle skewed join keys, including a skewed null key."""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from landloom.functions.sqltext import quoted
from landloom.workspace import materialize, materialize_with

BROADCAST_SETTING = "spark.landloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Keys outside the top 100 each account for under 1% of rows, which adaptive query execution handles well.
_MAX_SALTED_KEYS = 100
_SALTS_PER_PARTITION = 4
_SLOT_BYTES = 8
# Salting a lookup key replicates the matching fact rows, which is only worthwhile for large enough salt buckets.
_MIN_LOOKUP_ROWS_PER_SALT = 1000
_REORDERING_PLAN_PATTERN = re.compile(
    r"(?m)^[\s:+-]*(Join|Aggregate|Deduplicate|Distinct|Window|Repartition|Sort)|JDBCRelation"
)


def _estimate_value_bytes(
    value_expr: str, data_type: DataType, depth: int = 0
) -> int | str:
    """Estimate a value's size in Spark's row format: an int for fixed-width types, otherwise a SQL expression."""
    if isinstance(data_type, StringType | BinaryType):
        return f"{2 * _SLOT_BYTES}L + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        sizes = [2 * _SLOT_BYTES]
        sizes += [
            _estimate_value_bytes(
                f"{value_expr}.{quoted(field.name)}", field.dataType, depth
            )
            for field in data_type
        ]
        return (
            sum(sizes)
            if all(isinstance(size, int) for size in sizes)
            else " + ".join(map(str, sizes))
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _estimate_value_bytes(
            f"_item{depth}", data_type.elementType, depth + 1
        )
        is_fixed_width = isinstance(item_bytes, int)
        payload_bytes = (
            f"{item_bytes}L * array_size({value_expr})"
            if is_fixed_width
            else f"aggregate({value_expr}, 0L, (_n, _item{depth}) -> _n + {item_bytes})"
        )
        return f"{3 * _SLOT_BYTES}L + coalesce({payload_bytes}, 0L)"
    return _SLOT_BYTES


def estimate_row_bytes(df: DataFrame) -> str:
    """Return a SQL expression estimating a row's in-memory size when broadcast."""
    sizes = " + ".join(
        str(_estimate_value_bytes(quoted(field.name), field.dataType))
        for field in df.schema
    )
    return f"({_SLOT_BYTES}L + {sizes})"


def _is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a shuffle-free file scan, which is cheap to re-read and has a stable row order."""
    return not _REORDERING_PLAN_PATTERN.search(
        df._jdf.queryExecution().analyzed().toString()
    )


def _null_safe_key_hash(keys: list[str]) -> str:
    """Hash the keys with null flags. Spark's hashes skip nulls, so (1, null) and (null, 1) would otherwise collide."""
    return f"xxhash64({', '.join(f'{key}, {key} IS NULL' for key in keys)})"


def _find_skewed_keys(
    df: DataFrame, keys: list[str], weight: str = "1", least_piece: int = 1
) -> dict[int, int]:
    """Map the hash of each skewed key to the number of salt buckets it needs."""
    total_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = (
        df.selectExpr(f"{_null_safe_key_hash(keys)} AS key", f"{weight} AS weight")
        .rollup("key")
        .sum("weight")
    )
    key_counts = dict(
        counts_df.orderBy(desc("sum(weight)")).limit(_MAX_SALTED_KEYS + 1).collect()
    )
    total_rows = key_counts.pop(None, 0)
    salt_counts = {
        key: min(math.ceil(count * total_salts / total_rows), count // least_piece)
        for key, count in key_counts.items()
    }
    return {key: count for key, count in salt_counts.items() if count > 1}


def _analyze_lookup_skew(
    lookup_df: DataFrame, keys: list[str], how: str, has_condition: bool
) -> tuple[DataFrame, dict]:
    """Return the lookup rows to join and the skewed lookup keys that can be salted for this join type."""
    if has_condition and how != "inner":
        return lookup_df, {}
    skewed_keys = _find_skewed_keys(
        lookup_df, keys, least_piece=_MIN_LOOKUP_ROWS_PER_SALT
    )
    if skewed_keys and how in ("semi", "anti"):
        return lookup_df.select(*keys).distinct(), {}
    return lookup_df, skewed_keys


@dataclass(frozen=True)
class _KeySalter:
    """Salts the skewed keys on one side of a join and replicates the other side's matching rows once per salt."""

    name: str
    frequent: dict[int, int]

    def pieces(self, keys: list[str]) -> str:
        cases = " ".join(
            f"WHEN {key}L THEN {count}" for key, count in self.frequent.items()
        )
        return f"CASE {_null_safe_key_hash(keys)} {cases} ELSE 1 END"

    def split(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Add the salt column. Task retries must assign the same salts, so row position is used only if stable."""
        if not self.frequent:
            return df
        salt_source = (
            "spark_partition_id()"
            + " + monotonically_increasing_id() % (1L << 33)" * _is_plain_scan(df)
        )
        return df.selectExpr(
            "*", f"int(({salt_source}) % {self.pieces(keys)}) AS {self.name}"
        )

    def copy(self, df: DataFrame, keys: list[str]) -> DataFrame:
        if not self.frequent:
            return df
        return df.selectExpr(
            "*", f"explode(sequence(0, {self.pieces(keys)} - 1)) AS {self.name}_copy"
        )


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is materialized and sized once, for joining to larger tables.

    It is broadcast if its estimated size is within ``spark.landloom.broadcastBytes``. Otherwise a
    shuffle join is used, with skewed keys salted on both sides.

    Attributes:
        fact_counts: Optional ``count`` per fact key, which avoids scanning the fact table twice in a join.
    """

    rows: DataFrame
    size_bytes: int
    fact_counts: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and estimate its size in the same pass."""
        materialized_df, metrics = materialize_with(
            df, size_bytes=f"coalesce(sum({estimate_row_bytes(df)}), 0L)"
        )
        return cls(materialized_df, metrics["size_bytes"])

    @classmethod
    def per_key(
        cls,
        fact_df: DataFrame,
        keys: list[str],
        derive_fn: Callable[[DataFrame], DataFrame],
    ) -> "Lookup":
        """Derive a lookup from the distinct ``keys`` of ``fact_df`` to join back, scanning the key columns once."""
        counts_df = materialize(fact_df.groupBy(*map(quoted, keys)).count())
        return replace(
            cls.of(derive_fn(counts_df.drop("count"))), fact_counts=counts_df
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether this table is small enough to broadcast, which avoids shuffling the other side."""
        return self.size_bytes <= int(
            self.rows.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def narrowed(self, *columns: str, where: str | None = None) -> "Lookup":
        """Filter rows and select or rename columns, keeping the original size estimate as an upper bound."""
        return replace(
            self,
            rows=(self.rows.where(where) if where else self.rows).selectExpr(*columns),
        )

    def join(
        self,
        fact_df: DataFrame,
        on: str | list[str] | dict[str, str],
        how: str = "inner",
        where: str | None = None,
        null_safe: bool = False,
    ) -> DataFrame:
        """Join ``fact_df`` to this lookup, adding the lookup's non-key columns.

        Args:
            on: Join keys present on both sides, or a map from lookup key columns to SQL expressions over
                ``fact_df``. The lookup's key columns are dropped from the result.
            how: 'inner', 'left', 'semi' or 'anti'.
            where: An additional join condition over the columns of both sides. When set, skewed lookup
                keys are salted only in an inner join.
            null_safe: Whether null keys match each other.
        """
        key_exprs = (
            on
            if isinstance(on, dict)
            else {key: quoted(key) for key in ([on] if isinstance(on, str) else on)}
        )
        temp_prefix = "_key"
        while any(
            column.lower().startswith(temp_prefix)
            for column in (*fact_df.columns, *self.rows.columns)
        ):
            temp_prefix = f"_{temp_prefix}"
        key_aliases = {
            column: f"{temp_prefix}{position}"
            for position, column in enumerate(key_exprs)
        }
        lookup_keys = list(key_aliases.values())
        lookup_df = self.rows.toDF(
            *[key_aliases.get(column, column) for column in self.rows.columns]
        )
        fact_keys = [
            f"CAST({sql} AS {self.rows.schema[key].dataType.simpleString()})"
            for key, sql in key_exprs.items()
        ]
        conditions = [
            f"{fact_key} {'<=>' if null_safe else '='} {key}"
            for fact_key, key in zip(fact_keys, lookup_keys)
        ]
        conditions += [f"({where})"] if where else []
        if self.is_broadcast:
            return fact_df.join(
                broadcast(lookup_df), expr(" AND ".join(conditions)), how
            ).drop(*lookup_keys)

        if not null_safe:
            lookup_df = lookup_df.where(
                " AND ".join(f"{key} IS NOT NULL" for key in lookup_keys)
            )
        fact_df, skewed_fact_keys = self._counted_facts(fact_df, fact_keys)
        lookup_df, skewed_lookup_keys = _analyze_lookup_skew(
            lookup_df, lookup_keys, how, has_condition=bool(where)
        )
        fact_salter = _KeySalter(f"{temp_prefix}_facts", skewed_fact_keys)
        lookup_salter = _KeySalter(f"{temp_prefix}_table", skewed_lookup_keys)
        fact_df = lookup_salter.copy(fact_salter.split(fact_df, fact_keys), fact_keys)
        lookup_df = fact_salter.copy(
            lookup_salter.split(lookup_df, lookup_keys), lookup_keys
        )
        conditions += [
            f"{salter.name} = {salter.name}_copy"
            for salter in (fact_salter, lookup_salter)
            if salter.frequent
        ]
        joined_df = fact_df.join(
            lookup_df.hint("merge"), expr(" AND ".join(conditions)), how
        )
        if lookup_salter.frequent:
            # A skewed lookup key always matches, so drop replicas that only look unmatched due to an empty salt bucket.
            joined_df = joined_df.where(
                f"{lookup_salter.name} IS NOT NULL OR {lookup_salter.pieces(fact_keys)} = 1"
            )
        return joined_df.drop(
            *(column for column in joined_df.columns if column.startswith(temp_prefix))
        )

    def _counted_facts(
        self, fact_df: DataFrame, fact_keys: list[str]
    ) -> tuple[DataFrame, dict]:
        """Return the fact table and its skewed keys, without recomputing an upstream shuffle to count them."""
        if self.fact_counts is not None:
            return fact_df, _find_skewed_keys(self.fact_counts, fact_keys, "count")
        fact_df = fact_df if _is_plain_scan(fact_df) else materialize(fact_df)
        return fact_df, _find_skewed_keys(fact_df, fact_keys)
